"""Fill-in-the-middle training texts, made and undone with a piece table.

A document is a list of pieces: ranges of two buffers that never change, its own text
and the sentinels. Cutting splits a piece in two, arranging puts the pieces in another
order with sentinels between them, and undoing puts them back. No text is copied until
the finished pieces are written out, and hashes read the pieces one after another.

Texts are cut behind words: a unit is a word with the white space before it, or white
space at the end. Where and whether a text is cut depends on its doc_id and the seed
alone, so a document gives the same result in every run and on every executor.

Defined results: null and empty texts, and those that hold a sentinel already, stay as they
are (form ``plain``, null as empty); a null doc_id counts as empty text when cuts are drawn;
repeated rows give equal results. All columns of the input stay, and those added here
replace any of the same name.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dugout.llm.words import SPACES
from dugout.session import ship_package

Piece = tuple[int, int, int]  # buffer, start, end
TEXT, MARKS = 0, 1
SENTINELS = b"<P><S><M>"
BEFORE, AFTER, MIDDLE = (MARKS, 0, 3), (MARKS, 3, 6), (MARKS, 6, 9)
# How each form arranges prefix (0), middle (1) and suffix (2), and the sentinel before each.
FORMS = {"psm": ((BEFORE, 0), (AFTER, 2), (MIDDLE, 1)), "spm": ((AFTER, 2), (BEFORE, 0), (MIDDLE, 1))}
IS_SPACE = np.isin(np.arange(256), list(SPACES))


def unit_ends(raw: bytes) -> np.ndarray:
    """Offsets at which the units of a text end."""
    if not raw:
        return np.zeros(0, np.int64)
    space = IS_SPACE[np.frombuffer(raw, np.uint8)]
    return np.append(np.flatnonzero(~space[:-1] & space[1:]) + 1, len(raw))


def cut(pieces: list[Piece], at: int) -> list[Piece]:
    """Split the piece that spans offset ``at`` of the document; at its start or end, into an empty piece and the rest."""
    for i, (buffer, start, end) in enumerate(pieces):
        if at <= end - start:
            return [*pieces[:i], (buffer, start, start + at), (buffer, start + at, end), *pieces[i + 1:]]
        at -= end - start
    raise ValueError("cut beyond the end")


def arrange(pieces: list[Piece], form: str) -> list[Piece]:
    """Prefix, middle and suffix in the order of a form, each behind its sentinel."""
    return [piece for mark, part in FORMS[form] for piece in (mark, pieces[part])]


def restore(output: bytes, form: str) -> list[Piece]:
    """Pieces of an output that make up the text it came from."""
    if form not in FORMS:
        return [(TEXT, 0, len(output))]
    parts, end = {}, len(output)
    for (_, first, last), part in reversed(FORMS[form]):
        start = output.rindex(SENTINELS[first:last], 0, end)
        parts[part] = (TEXT, start + last - first, end)
        end = start
    return [parts[i] for i in range(len(parts))]


def read(pieces: list[Piece], text: bytes) -> Iterator[memoryview]:
    buffers = memoryview(text), memoryview(SENTINELS)
    return (buffers[buffer][start:end] for buffer, start, end in pieces)


def digest(pieces: list[Piece], text: bytes) -> str:
    """SHA-256 of the pieces end to end."""
    total = sha256()
    for part in read(pieces, text):
        total.update(part)
    return total.hexdigest()


def characters(raw: memoryview) -> int:
    """Code points in UTF-8 text: bytes that don't continue another."""
    return int(np.count_nonzero((np.frombuffer(raw, np.uint8) & 0xC0) != 0x80))


def infill(doc_id: str, raw: bytes, share: float, suffix_first: float, seed: int) -> dict:
    """Cut and arrange one text; the result's pieces, form and sizes."""
    ends = unit_ends(raw)
    h = np.frombuffer(sha256(f"{seed}:{doc_id}".encode()).digest()[:16], ">u4").tolist()
    found = {"n": len(ends), "form": "plain", "prefix_chars": None, "middle_chars": None, "pieces": [(TEXT, 0, len(raw))]}
    if not raw or h[2] % 100 >= 100 * share or any(SENTINELS[i:i + 3] in raw for i in (0, 3, 6)):
        return found
    offsets = np.append(0, ends)
    first, last = sorted(int(offsets[x % (len(ends) + 1)]) for x in h[:2])
    pieces = cut(cut(found["pieces"], last), first)
    prefix, middle, _ = read(pieces, raw)
    form = "spm" if h[3] % 100 < 100 * suffix_first else "psm"
    return found | {"form": form, "prefix_chars": characters(prefix), "middle_chars": characters(middle), "pieces": arrange(pieces, form)}


RESULT = "struct<n: long, form: string, prefix_chars: long, middle_chars: long, output: string, output_sha256: string>"


def infilled(spark: SparkSession, docs: DataFrame, share: float = 0.5, suffix_first: float = 0.8, seed: int = 42) -> DataFrame:
    """Documents (doc_id, text) with ``output``, its ``form``, the unit count ``n``, and the sizes of prefix and middle.

    ``share`` of the texts are cut; of those, ``suffix_first`` begin with the suffix (``spm``), the others with the prefix (``psm``).
    """
    ship_package(spark)

    @F.arrow_udf(RESULT)
    def made(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for ids, texts in batches:
            rows = []
            for doc_id, text in zip(ids.to_pylist(), pc.cast(texts, pa.binary())):
                raw = text.as_py() or b""
                row = infill(doc_id or "", raw, share, suffix_first, seed)
                pieces = row.pop("pieces")
                rows.append((*row.values(), b"".join(read(pieces, raw)), digest(pieces, raw)))
            columns = zip(*rows) if rows else [[]] * 6
            types = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary(), pa.string()]
            arrays = [pa.array(c, t) for c, t in zip(columns, types)]
            arrays[4] = arrays[4].cast(pa.string())
            yield pa.StructArray.from_arrays(arrays, names=["n", "form", "prefix_chars", "middle_chars", "output", "output_sha256"])

    done = docs.select(F.struct(*docs.columns).alias("row"), made(F.col("doc_id").cast("string"), F.col("text")).alias("made"))
    names = ["n", "form", "prefix_chars", "middle_chars", "output", "output_sha256"]
    return done.select(*[F.col(f"row.`{c}`") for c in docs.columns if c.lower() not in names], *[f"made.{n}" for n in names])


def restored(spark: SparkSession, output: Column, form: Column) -> Column:
    """The original text of an output (``text``) and its hash (``sha256``)."""
    ship_package(spark)

    @F.arrow_udf("struct<text: string, sha256: string>")
    def undone(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for outputs, forms in batches:
            texts, hashes = [], []
            for value, form in zip(pc.cast(outputs, pa.binary()), forms.to_pylist()):
                raw = value.as_py() or b""
                pieces = restore(raw, form)
                texts.append(b"".join(read(pieces, raw)))
                hashes.append(digest(pieces, raw))
            yield pa.StructArray.from_arrays([pa.array(texts, pa.binary()).cast(pa.string()), pa.array(hashes, pa.string())], names=["text", "sha256"])

    return undone(output, form)


def infilled_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Half of all documents cut for infilling, with hashes of each output and of the text restored from it."""
    made = infilled(spark, spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text"))
    return made.withColumn("restored_sha256", restored(spark, F.col("output"), F.col("form"))["sha256"]).drop("text", "output")
