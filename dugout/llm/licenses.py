"""Finding licence notices in documents.

Word runs of the notices are winnowed into an inverted index. Document runs found in it
propose a notice and where it would begin; a banded alignment of notice and text then
counts the words that agree in order. The band follows the runs that both have, so neither
small edits nor added sentences hide a notice. Reported are the share of the notice that was
found and its span in the text.

Each text is compared with the index while it is read, without a shuffle. The notices are
given by the caller, or are ``NOTICES`` and the full texts in ``license_texts``. Marks made
for machines, SPDX lines and Creative Commons links, name their licence themselves.

Defined results: null and empty texts hold no notice; a notice that occurs again is
reported again; of notices over the same words the one with most words found is reported.
Notices under 8 words must be there whole, as a single word may name another licence.
Punctuation around words doesn't count, nor do comment marks and rules between them.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dugout.llm.words import batch_words, gram_hashes, row_slices, word_hashes
from dugout.session import ship_package

# Common notices of public licences, by SPDX name where there is one.
NOTICES = {
    "MIT": "Released under the MIT License.",
    "MIT-text": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
                "associated documentation files (the \"Software\"), to deal in the Software without restriction",
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "Apache-2.0-header": "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file "
                         "except in compliance with the License.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "GPL-header": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
                  "General Public License as published by the Free Software Foundation",
    "BSD": "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
           "that the following conditions are met",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "all-rights-reserved": "All rights reserved.",
}


def _short_notices() -> dict[str, list[str]]:
    """The usual ways to name a licence and its version in a few words."""
    found = {name: [f"under the {x} license" for x in names] + [f"under {x} license" for x in names] for name, names in {
        "MIT": ["MIT"], "ISC": ["ISC"], "BSD": ["BSD"], "BSD-2-Clause": ["BSD 2-Clause", "BSD-2-Clause", "Simplified BSD"],
        "BSD-3-Clause": ["BSD 3-Clause", "BSD-3-Clause", "New BSD", "Modified BSD"], "Zlib": ["zlib"], "BSL-1.0": ["Boost Software"]}.items()}
    found["Unlicense"] = ["This is free and unencumbered software released into the public domain", "under the Unlicense"]
    found["CC0-1.0"] = ["CC0 1.0 Universal", "Creative Commons Zero v1.0 Universal"]
    for name, title, versions in [
            ("GPL", "GNU General Public License", "1 2 3"), ("LGPL", "GNU Lesser General Public License", "2.1 3"),
            ("LGPL", "GNU Library General Public License", "2"), ("AGPL", "GNU Affero General Public License", "3"),
            ("Apache", "Apache License", "2.0"), ("MPL", "Mozilla Public License", "1.1 2.0"), ("EPL", "Eclipse Public License", "1.0 2.0"),
            ("EUPL", "European Union Public Licence", "1.1 1.2"), ("GFDL", "GNU Free Documentation License", "1.2 1.3"), ("Artistic", "Artistic License", "2.0")]:
        for v in versions.split():
            full = v if "." in v else f"{v}.0"
            found[f"{name}-{full}"] = [f"{title} {mark}{x}" for mark in ("", "v", "version ", "v. ") for x in sorted({v, full})]
        if "GNU" in title:
            found[f"{name}-header"] = [f"under the terms of the {title} as published by the Free Software Foundation"]
    for code, title in {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial", "BY-ND": "Attribution-NoDerivatives",
                        "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}.items():
        for v, kind in {"1.0": "Generic", "2.0": "Generic", "2.5": "Generic", "3.0": "Unported", "4.0": "International"}.items():
            titles = {title, title.replace("NoDerivatives", "NoDerivs")}
            found[f"CC-{code}-{v}"] = [f"Licensed under CC {code} {v}", f"CC {code} {v}", *[f"Creative Commons {t} {v}" for t in sorted(titles)],
                                       *[f"This work is licensed under a Creative Commons {t} {v} {kind} License." for t in sorted(titles)]]
    return found


def all_notices() -> list[tuple[str, str]]:
    """Licence names with their notices, short ones and full texts."""
    texts = [(f"{path.stem}-text", path.read_text(encoding="utf-8")) for path in sorted((Path(__file__).parent / "license_texts").glob("*.txt"))]
    return [*NOTICES.items(), *[(name, text) for name, texts in _short_notices().items() for text in texts], *texts]


GRAM, WINDOW, BAND, WHOLE = 3, 2, 8, 8
EDGES = ".,;:()[]<>\"'*#/=-!%|"
MARKS = re.compile(r"SPDX-License-Identifier:[ \t]*(?P<spdx>\(*[A-Za-z0-9.+-]+\)*(?:[ \t]+(?:OR|AND|WITH)[ \t]+\(*[A-Za-z0-9.+-]+\)*)*)"
                   r"|creativecommons\.org/licenses/(?P<cc>by(?:-nc)?(?:-sa|-nd)?)/(?P<version>[0-9]\.[0-9])", re.IGNORECASE)
RESULT = "array<struct<license: string, coverage: double, start: int, end: int>>"


def winnowed(grams: np.ndarray) -> np.ndarray:
    """Places of the smallest hash of each window, the rightmost of equals."""
    if len(grams) < WINDOW:
        return np.arange(len(grams))
    windows = np.lib.stride_tricks.sliding_window_view(grams, WINDOW)[:, ::-1]
    return np.unique(np.arange(len(windows)) + WINDOW - 1 - windows.argmin(axis=1))


def notice_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all texts' words without punctuation around them, and how many each text has; bare punctuation is no word."""
    words, counts = batch_words(texts)
    words = pc.ascii_trim(words, characters=EDGES)
    some = pc.greater(pc.binary_length(words), 0)
    of_text = np.repeat(np.arange(len(counts)), counts)[some.to_numpy(zero_copy_only=False)]
    return word_hashes(words.filter(some)), np.bincount(of_text, minlength=len(counts))


def marks(text: str) -> list[dict]:
    """Licences named by SPDX lines and Creative Commons links."""
    return [{"license": m["spdx"] or f"CC-{m['cc'].upper()}-{m['version']}", "coverage": 1.0, "start": m.start(), "end": m.end()}
            for m in MARKS.finditer(text)]


def notice_index(notices: list[tuple[str, str]]) -> tuple[list[str], list[np.ndarray], dict[int, list[tuple[int, int]]], np.ndarray]:
    """Names, word hashes, the inverted index (gram to notice and place), and the grams that no window may skip."""
    flat, counts = notice_words(pa.array([text for _, text in notices], pa.string()))
    texts = np.split(flat, np.cumsum(counts)[:-1])
    index: dict[int, list[tuple[int, int]]] = {}
    for i, text in enumerate(texts):
        grams = gram_hashes(text, GRAM)
        # All grams of the notices are listed: a text's window may choose any of them at the notice's edge.
        for place, gram in enumerate(grams.tolist()):
            index.setdefault(gram, []).append((i, place))
    # A notice shorter than a window of grams could be passed over by winnowing.
    brief = [gram_hashes(t, GRAM) for t in texts if len(t) < GRAM + WINDOW - 1]
    return [name for name, _ in notices], texts, index, np.concatenate([np.zeros(0, np.uint64), *brief])


def band(size: int, begin: int, runs: np.ndarray) -> np.ndarray:
    """Where each of a notice's words should stand in the text, by the longest chain of common runs (rows of notice place, text place)."""
    ends: list[int] = []  # the lowest notice place that ends a chain of each length
    chain: list[int] = []
    before = np.full(len(runs), -1)
    for r in np.lexsort((-runs[:, 0], runs[:, 1])).tolist():
        k = bisect_left(ends, int(runs[r, 0]))
        before[r] = chain[k - 1] if k else -1
        ends[k:k + 1], chain[k:k + 1] = [int(runs[r, 0])], [r]
    at, path = chain[-1] if chain else -1, []
    while at >= 0:
        path.append(at)
        at = before[at]
    if not path:
        return begin + np.arange(size)
    known, place = runs[path[::-1]].T
    # A run belongs to another place if more foreign words lie before it than the notice has from there on, and so at the front.
    added = np.diff(place - known)
    known, place = (x[:np.flatnonzero(np.r_[added > size - known[1:], True])[0] + 1] for x in (known, place))
    added = np.diff(place - known)
    known, place = (x[np.flatnonzero(np.r_[True, added > known[:-1] + GRAM])[-1]:] for x in (known, place))
    words = np.arange(size)
    # Before the first run and after the last one, words go on side by side.
    outside = np.minimum(words - known[0], 0) + np.maximum(words - known[-1], 0)
    return np.rint(np.interp(words, known, place)).astype(np.int64) + outside


def align(notice: np.ndarray, text: np.ndarray, expected: np.ndarray) -> tuple[int, int, int]:
    """Most words agreeing in order near their ``expected`` places, which never fall: (count, first place, end place)."""
    width = 2 * BAND + 1
    first = expected - BAND
    moved = np.diff(first, prepend=first[0] - 1)
    columns = np.arange(width)
    # best[i, d]: words of notice[:i] found in the text up to place first[i - 1] + d.
    best = np.zeros((len(notice) + 1, width), np.int32)
    for i, word in enumerate(notice):
        at = first[i] + columns
        same = (at >= 0) & (at < len(text)) & (text[np.clip(at, 0, len(text) - 1)] == word)
        here = np.minimum(columns + moved[i], width - 1)
        left = np.where(here > 0, best[i][np.minimum(columns + moved[i] - 1, width - 1)], 0)
        best[i + 1] = np.maximum.accumulate(np.maximum(left + same, best[i][here]))
    i, d = len(notice), int(best[-1].argmax())
    count, places = int(best[-1].max()), []
    while i and best[i, d]:
        place, here = int(first[i - 1]) + d, d + int(moved[i - 1])
        left = best[i - 1, min(here - 1, width - 1)] if here > 0 else 0
        # Matches go first, so that the span is as short as it can be.
        if 0 <= place < len(text) and text[place] == notice[i - 1] and left + 1 == best[i, d]:
            places.append(place)
            i, d = i - 1, min(max(here - 1, 0), width - 1)
            if not left:
                break
        elif d and best[i, d - 1] == best[i, d]:
            d -= 1
        else:
            i, d = i - 1, min(here, width - 1)
    return (count, places[-1], places[0] + 1) if places else (0, 0, 0)


def scan(words: np.ndarray, grams: np.ndarray, known: tuple, least_coverage: float) -> list[tuple[int, float, int, int]]:
    """Notices in one text as (notice, coverage, first word, end word)."""
    _, notices, index, brief = known
    places = np.union1d(winnowed(grams), np.flatnonzero(np.isin(grams, brief)))
    proposed: dict[int, list[tuple[int, int]]] = {}
    for place in places.tolist():
        for i, p in index.get(int(grams[place]), ()):
            proposed.setdefault(i, []).append((p, place))
    runs = {i: np.array(each) for i, each in proposed.items()}
    begins = []
    for i in sorted(runs):
        each = np.sort(runs[i][:, 1] - runs[i][:, 0])
        # With four of five words in order, at least a tenth as many winnowed runs as words agree.
        votes = np.searchsorted(each, each + BAND, side="right") - np.searchsorted(each, each - BAND)
        enough = votes >= (len(notices[i]) / 20 if least_coverage >= 0.8 else 1)
        begins += [(i, begin) for begin in np.unique(each[enough]).tolist()]
    found, last = [], (-1, 0)
    for i, begin in begins:
        if i == last[0] and begin <= last[1]:
            continue  # the alignment before covers it
        size = len(notices[i])
        least = least_coverage * size if size >= WHOLE else size
        # Up to a quarter of the notice's length may have been added to it.
        low, high = max(begin - BAND, 0), max(begin + size + max(BAND, size // 4), 0)
        near = words[low:high]
        if len(near) < least or np.isin(notices[i], near).sum() < least:
            continue  # too few of its words are there in any order
        inside = runs[i][(runs[i][:, 1] >= low) & (runs[i][:, 1] < high)]
        count, start, end = align(notices[i], words, band(size, begin, inside))
        last = (i, begin + BAND)
        if count >= least:
            found.append((i, count / len(notices[i]), start, end))
            last = (i, max(begin + BAND, end - size // 2))
    kept: list[tuple[int, float, int, int]] = []
    for hit in sorted(found, key=lambda h: (-round(h[1] * len(notices[h[0]])), -h[1], h[2], h[0])):
        if all(hit[3] <= k[2] or hit[2] >= k[3] for k in kept):
            kept.append(hit)
    return sorted(kept, key=lambda h: h[2])


def license_notices(spark: SparkSession, text: Column, notices: dict[str, str] | None = None, least_coverage: float = 0.8) -> Column:
    """Notices in a text: array of (license, coverage, start, end), places in code points."""
    ship_package(spark)
    known = notice_index(list(notices.items()) if notices else all_notices())
    every = np.array(sorted(known[2]), np.uint64)

    @F.arrow_udf(RESULT)
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct([("license", pa.string()), ("coverage", pa.float64()), ("start", pa.int32()), ("end", pa.int32())]))
        for texts in batches:
            out: list[list[dict]] = [[] for _ in range(len(texts))]
            for first, stop in row_slices(texts):
                words, counts = notice_words(texts.slice(first, stop - first))
                ends = np.cumsum(counts)
                hits = np.flatnonzero(np.isin(gram_hashes(words, GRAM), every))
                for doc in np.unique(np.searchsorted(ends, hits, side="right")):
                    own = words[ends[doc] - counts[doc]:ends[doc]]
                    found = scan(own, gram_hashes(own, GRAM), known, least_coverage)
                    if found:
                        places = [m.span() for m in re.finditer(r"[^ \t-\r]+", texts[first + int(doc)].as_py()) if m[0].strip(EDGES)]
                        out[first + int(doc)] = [{"license": known[0][i], "coverage": c, "start": places[a][0], "end": places[b - 1][1]}
                                                 for i, c, a, b in found]
            if not notices:
                for i in np.flatnonzero(pc.fill_null(pc.match_substring_regex(texts, "(?i)spdx-license|creativecommons"), False)):
                    named = marks(texts[int(i)].as_py())
                    apart = [n for n in out[i] if all(n["end"] <= m["start"] or n["start"] >= m["end"] or n["end"] - n["start"] > m["end"] - m["start"] for m in named)]
                    out[i] = sorted(apart + named, key=lambda n: n["start"])
            yield pa.array(out, kind)

    return search(text)


def license_scan(spark: SparkSession, tables: str) -> DataFrame:
    """Every licence notice in the documents: doc_id, license, coverage, start, end."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    return docs.select("doc_id", F.explode(license_notices(spark, F.col("text"))).alias("n")).select("doc_id", "n.*")
