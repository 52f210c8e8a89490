"""Warehouse-safe column names, and people's names in a form to compare.

Upstream boards use names such as ``K%``, ``wFB/C``, ``Stuff+`` and ``ERA-``.
Warehouses accept only letters, digits and underscores and compare names
ignoring case, so every published table is renamed by one rule. The rule
works on the schema (a list of names), never on rows.
"""

from __future__ import annotations

import re
import unicodedata

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_NOT_SAFE = re.compile(r"[^A-Za-z0-9_]")
_UNDERSCORE_RUNS = re.compile(r"_+")


def sanitize_name(name: str, position: int) -> str:
    """Clean one name, before collisions are resolved.

    In order: ``%`` to ``_pct``; ``/`` to ``_per_``; ``+`` to ``_plus``; a final
    ``-`` to ``_minus``; anything but ASCII letters, digits and ``_`` to ``_``;
    runs of ``_`` to one; strip ``_`` from both ends; ``_`` before a leading
    digit; an empty result becomes ``col_<position>``.
    """
    new = name.replace("%", "_pct").replace("/", "_per_").replace("+", "_plus")
    if new.endswith("-"):
        new = new[:-1] + "_minus"
    new = _NOT_SAFE.sub("_", new)
    new = _UNDERSCORE_RUNS.sub("_", new)
    new = new.strip("_")
    if new and new[0].isdigit():
        new = "_" + new
    if not new:
        new = f"col_{position}"
    return new


def sanitize_names(names: list[str]) -> list[str]:
    """Sanitize a whole schema: clean each name, then make them unique.

    Left to right, a cleaned name equal ignoring case to an earlier result
    gets the first free suffix ``_1``, ``_2``, ... (the suffixed name is itself
    checked). The output is unique ignoring case and a fixed point: running
    it again changes nothing.
    """
    taken: set[str] = set()
    out: list[str] = []
    for position, name in enumerate(names):
        base = sanitize_name(name, position)
        candidate = base
        n = 0
        while candidate.lower() in taken:
            n += 1
            candidate = f"{base}_{n}"
        taken.add(candidate.lower())
        out.append(candidate)
    return out


def renames(names: list[str]) -> list[tuple[int, str, str]]:
    """(position, original, sanitized) for every column."""
    return [(i, old, new) for i, (old, new) in enumerate(zip(names, sanitize_names(names)))]


def sanitize_columns(df: DataFrame) -> DataFrame:
    """Rename all columns positionally, which copes with dots and case twins."""
    return df.toDF(*sanitize_names(df.columns))


def _accented() -> tuple[str, str]:
    """Letters that decompose into one letter and combining marks, and those plain letters."""
    pairs = []
    for c in map(chr, range(0x80, 0x3400)):
        plain = "".join(d for d in unicodedata.normalize("NFD", c) if not unicodedata.category(d).startswith("M"))
        if plain != c and len(plain) == 1:
            pairs.append((c, plain))
    return "".join(a for a, _ in pairs), "".join(b for _, b in pairs)


def person_key(name: Column | str) -> Column:
    """A person's name without case, accents, outer white space and the length of inner white space."""
    name = F.col(name) if isinstance(name, str) else name
    plain = F.regexp_replace(F.translate(F.lower(name), *_accented()), r"\p{M}+", "")
    return F.trim(F.regexp_replace(plain, r"(?U)\s+", " "))
