"""What changed between two versions of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dugout.functions.types import nan_to_null, q


def table_changes(old: DataFrame, new: DataFrame, key: list[str]) -> DataFrame:
    """One row per key that was added, removed or revised, with the revised columns' names.

    ``key`` is unique in both tables; null key parts compare equal. NaN counts
    as null, null equals null, and a column that one table lacks is null
    there. One shuffle of both tables on the key.
    """
    columns = sorted((set(old.columns) | set(new.columns)) - set(key))

    def side(df: DataFrame, name: str) -> DataFrame:
        df = nan_to_null(df)
        values = [(q(c) if c in df.columns else F.lit(None)).alias(f"c{i}") for i, c in enumerate(columns)]
        return df.select(F.struct(*[q(k) for k in key]).alias("key"), F.struct(F.lit(True).alias("is"), *values).alias(name))

    both = side(old, "old").join(side(new, "new"), "key", "full")
    differing = F.array_compact(F.array(F.lit(None).cast("string"), *[
        F.when(~F.col(f"old.c{i}").eqNullSafe(F.col(f"new.c{i}")), F.lit(c)) for i, c in enumerate(columns)]))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed") \
        .when(F.size(differing) > 0, "revised")
    return both.select("key.*", change.alias("change"), F.when(change == "revised", F.array_join(differing, ","))
                       .alias("changed_columns")).where(F.col("change").isNotNull())
