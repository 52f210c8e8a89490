"""Staging boards as CSV files and reading them back with declared types.

A staged file is what a refresh leaves between fetching and publishing.
Reading it back never infers types: every field is read as text, the null
tokens become null, and each column is cast to the type the table declares.
An empty field (nothing between the commas) is null; a quoted empty field
(``""``, which is how the writer stores an empty string) stays an empty
string, so text values survive the round trip unchanged. Files whose headers differ are never read
together, because Spark's CSV reader aligns columns by position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Field text that stands for "no value" in staged files, besides the empty field.
NULL_TOKENS = ["NA"]

# Read-side marker for an unquoted empty field. The CSV reader hands it back for
# empty fields only (quoted empty fields come back as ""), and Spark turns a field
# equal to the null marker into null.
_EMPTY_FIELD = "\u0001"

_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
}


def stage_csv(df: DataFrame, path: str) -> None:
    """Write a staged copy with a header, replacing any earlier one; spaces kept."""
    df.write.mode("overwrite").options(**_CSV_OPTIONS).csv(path)


def read_staged_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a staged file as text by its header's names, null the NA tokens, then cast to the declared schema."""
    raw = spark.read.options(**_CSV_OPTIONS).option("nullValue", _EMPTY_FIELD).csv(path)
    cols = []
    for f in schema.fields:
        c = F.col(f"`{f.name}`")
        c = F.when(c.isin(NULL_TOKENS), F.lit(None)).otherwise(c)
        cols.append((c if isinstance(f.dataType, T.StringType) else c.try_cast(f.dataType)).alias(f.name))
    return raw.select(*cols)
