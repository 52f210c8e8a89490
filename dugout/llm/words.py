"""Splitting Arrow text columns into lower-cased words, a whole batch at a time."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SPACES = b" \t\n\x0b\x0c\r"


def batch_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Words of all texts end to end (A-Z lower-cased), and how many each text has.

    Words are runs of anything but ASCII white space; null and blank texts have none.
    """
    texts = pc.ascii_trim_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    lists = pc.ascii_split_whitespace(texts)
    counts = pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64)
    words = pc.list_flatten(lists)
    counts[pc.equal(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)] = 0
    if counts.sum() != len(words):
        words = words.filter(pc.greater(pc.binary_length(words), 0))
    return words, counts


def word_hashes(words: pa.Array) -> np.ndarray:
    """A 64-bit hash per word; each distinct word is hashed once."""
    coded = words.dictionary_encode()
    if isinstance(coded, pa.ChunkedArray):
        coded = coded.combine_chunks()
    distinct = np.fromiter(map(xxhash.xxh64_intdigest, coded.dictionary.to_numpy(zero_copy_only=False)),
                           np.uint64, len(coded.dictionary))
    return distinct[coded.indices.to_numpy(zero_copy_only=False)] if len(words) else np.zeros(0, np.uint64)


def gram_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Rolling hash of every run of ``size`` words (a polynomial in the words' hashes, modulo 2**64)."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = hashes[:n].copy()
    for i in range(1, size):
        out *= np.uint64(0x9E3779B97F4A7C15)
        out += hashes[i:i + n]
    return out ^ (out >> np.uint64(29))


def row_slices(batch: pa.Array, limit: int = 8 << 20) -> Iterator[tuple[int, int]]:
    """Ranges of rows holding about ``limit`` bytes of text each, so that long texts don't pile up in memory."""
    sizes = pc.fill_null(pc.binary_length(batch), 0).to_numpy(zero_copy_only=False)
    start, held = 0, 0
    for i, size in enumerate(sizes):
        if held and held + size > limit:
            yield start, i
            start, held = i, 0
        held += int(size)
    if start < len(sizes):
        yield start, len(sizes)


def word_runs(raw: bytes, overlap: int, size: int = 1 << 20) -> Iterator[list[bytes]]:
    """A text's words in runs of about ``size`` bytes; each run begins with the last ``overlap`` words before it."""
    raw, start, held = raw.lower(), 0, []
    while start < len(raw):
        end = start + size
        while end < len(raw) and raw[end] not in SPACES:
            end += 1
        words = held + raw[start:end].split()
        if words != held:
            yield words
        held = words[-overlap:] if overlap else []
        start = end
