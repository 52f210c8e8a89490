"""Document fingerprints by winnowing, in built-in Spark expressions.

A text is cut into pieces of up to four letters or digits, and other signs one by
one; pieces start anew with each word, so an edit leaves later words as they are.
Every run of five pieces has a hash, and of every window of six hashes the
smallest is kept, the rightmost one of equals. Two texts that share a run of
ten pieces therefore share a print, and its position tells where.

A print is one long: the hash in the upper 40 bits, and below them the position
counted down from 2**24, which makes the rightmost of equal hashes the smallest.
Positions are exact modulo 2**24 pieces.

Defined results: null and blank texts have no prints; a text under five pieces has
one print of all it has; texts that differ only in case or white space are equal.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PIECE = r"\p{L}{1,4}|\p{N}{1,4}|[^\s\p{L}\p{N}]"
LOW = (1 << 24) - 1


def _let(value: Column, body) -> Column:
    """``body`` of a value that is computed once."""
    return F.transform(F.array(value), body)[0]


def winnow(text: Column, gram: int = 5, window: int = 6) -> Column:
    """Prints of a text in order of position, as an array of longs."""
    pieces = F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(PIECE), F.lit(0))

    def starts(values: Column, size: int) -> Column:
        return F.sequence(F.lit(0), F.greatest(F.size(values) - size, F.lit(0)))

    def grams(hashes: Column) -> Column:
        return F.transform(starts(hashes, gram), lambda i: F.xxhash64(*[F.get(hashes, i + j) for j in range(gram)])
                           .bitwiseAND(F.lit(~LOW)).bitwiseOR(F.lit(LOW) - i.cast("long").bitwiseAND(F.lit(LOW))))

    def smallest(keys: Column) -> Column:
        return F.array_distinct(F.transform(starts(keys, window), lambda i: F.least(*[F.get(keys, i + j) for j in range(window)])))

    return _let(F.transform(pieces, lambda p: F.xxhash64(p)),
                lambda h: F.when(F.size(h) == 0, F.array().cast("array<long>")).otherwise(_let(grams(h), smallest)))


def print_positions(prints: Column) -> Column:
    """Hash and piece position of each print."""
    return F.transform(prints, lambda p: F.struct(
        F.shiftright(p, 24).alias("hash"), (F.lit(LOW) - p.bitwiseAND(F.lit(LOW))).alias("position")))


def print_hashes(prints: Column) -> Column:
    """The distinct hashes of the prints, without positions."""
    return F.array_distinct(F.transform(prints, lambda p: F.shiftright(p, 24)))


def likeness(a: Column, b: Column) -> Column:
    """Share of common hashes among all of two ``print_hashes`` (0 to 1); two texts without prints are alike."""
    common = F.size(F.array_intersect(a, b))
    return F.coalesce(common / F.nullif(F.size(a) + F.size(b) - common, F.lit(0)), F.lit(1.0))


def fingerprint_digest(prints: Column) -> Column:
    """A short text that is equal for equal prints at equal positions."""
    return F.lower(F.lpad(F.hex(F.xxhash64(prints)), 16, "0"))
