"""Data-quality checks that return rows instead of printed text.

All checks on one table share a single aggregated profile: one pass that
groups by season and counts rows and missing values of every column. Shape,
rows per season, null rates and the season-by-column null matrix are all
read from that profile, so the number of scans does not grow with the
number of columns or seasons. The profile is tiny (one row per season) and
is the only thing derived further.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dugout.functions.names import sanitize_names
from dugout.functions.types import is_missing

SEASON_CANDIDATES = ["season", "game_year"]
FINDINGS_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("check", T.StringType()),
    T.StructField("subject", T.StringType()),
    T.StructField("observed", T.DoubleType()),
    T.StructField("threshold", T.DoubleType()),
    T.StructField("severity", T.StringType()),
])
FAIL = "fail"
INFO = "info"


@dataclass(frozen=True)
class Expectations:
    """What a table must satisfy before it is published."""

    expected_seasons: tuple[int, int] | None = None
    required_columns: tuple[str, ...] = ()
    min_rows_per_season: int = 10
    max_null_pct: float = 50.0
    season_col: str | None = None
    duplicate_key: tuple[str, ...] | None = None
    season_candidates: tuple[str, ...] = field(default=tuple(SEASON_CANDIDATES))

    def season_column(self, columns: list[str]) -> str | None:
        if self.season_col:
            return self.season_col if self.season_col in columns else None
        return next((c for c in self.season_candidates if c in columns), None)

    def key(self, columns: list[str]) -> list[str] | None:
        if self.duplicate_key is not None:
            return list(self.duplicate_key) if all(c in columns for c in self.duplicate_key) else None
        season = self.season_column(columns)
        if season and "player_id" in columns:
            return ["player_id", season]
        return None


def profile(df: DataFrame, season_col: str | None) -> DataFrame:
    """One row per season (null season included): ``rows`` and missing counts per column.

    Missing means null, or NaN in floating-point columns. Column names are
    addressed by position so any name is safe.
    """
    types = [(f.name, f.dataType) for f in df.schema.fields]
    aggs = [F.count(F.lit(1)).alias("rows")]
    aggs += [F.count_if(is_missing(n, t)).alias(f"m{i}") for i, (n, t) in enumerate(types)]
    if season_col is None:
        out = df.agg(*aggs).withColumn("season", F.lit(None).cast("bigint"))
    else:
        out = df.groupBy(F.col(f"`{season_col}`").cast("bigint").alias("season")).agg(*aggs)
    return out


def collect_profile(df: DataFrame, season_col: str | None) -> list[dict]:
    """The profile as plain rows: one per season, so bounded by the number of seasons."""
    return [r.asDict() for r in profile(df, season_col).collect()]


def null_profile(df: DataFrame, max_null_pct: float = 50.0, top: int = 10) -> DataFrame:
    """Null percentage of every column; over-limit columns ranked, the worst ``top`` numbered."""
    seasons = collect_profile(df, None)
    total = sum(s["rows"] for s in seasons)
    stats = []
    for i, c in enumerate(df.columns):
        nulls = sum(s[f"m{i}"] for s in seasons)
        stats.append((i, c, 100.0 * nulls / total if total else None))
    over = sorted((x for x in stats if x[2] is not None and x[2] > max_null_pct), key=lambda x: (-x[2], x[1]))
    rank = {x[0]: r + 1 for r, x in enumerate(over[:top])}
    rows = [(i, c, v, v is not None and v > max_null_pct, rank.get(i)) for i, c, v in stats]
    return df.sparkSession.createDataFrame(
        rows, "position bigint, column_name string, null_pct double, over_limit boolean, rank_over bigint")


def season_null_matrix(df: DataFrame, season_col: str) -> DataFrame:
    """Per non-null season and column: rows, missing values and their percentage."""
    seasons = [s for s in collect_profile(df, season_col) if s["season"] is not None]
    rows = [(s["season"], c, s["rows"], s[f"m{i}"], 100.0 * s[f"m{i}"] / s["rows"])
            for s in seasons for i, c in enumerate(df.columns)]
    return df.sparkSession.createDataFrame(
        rows, "season bigint, column_name string, rows bigint, nulls bigint, null_pct double")


def rows_per_season(prof: DataFrame, min_rows: int = 10) -> DataFrame:
    return prof.where(F.col("season").isNotNull()).select(
        "season", "rows", (F.col("rows") < min_rows).alias("low"))


def season_coverage(spark: SparkSession, prof: DataFrame, start: int, end: int) -> DataFrame:
    """Seasons in [start, end] with no rows ('missing') and present seasons outside it ('extra')."""
    present = prof.where(F.col("season").isNotNull()).select("season")
    expected = spark.range(start, end + 1).select(F.col("id").alias("season"))
    missing = expected.join(present, "season", "left_anti").select("season", F.lit("missing").alias("status"))
    extra = present.join(expected, "season", "left_anti").select("season", F.lit("extra").alias("status"))
    return missing.unionByName(extra)


def season_span(prof: DataFrame) -> DataFrame:
    """First and last season and the number of distinct non-null seasons; all null without any."""
    s = prof.where(F.col("season").isNotNull())
    return s.agg(
        F.min("season").alias("first_season"),
        F.max("season").alias("last_season"),
        F.count("season").alias("n"),
    ).select("first_season", "last_season",
             F.when(F.col("n") > 0, F.col("n")).cast("bigint").alias("n_seasons"))


def duplicate_keys(df: DataFrame, key: list[str]) -> DataFrame:
    """Rows, distinct keys (null parts compare equal) and rows beyond the first per key."""
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.struct(*[F.col(f"`{k}`") for k in key])).alias("distinct_keys"),
    ).withColumn("duplicates", F.col("rows") - F.col("distinct_keys"))


def required_columns(spark: SparkSession, columns: list[str], required: list[str]) -> DataFrame:
    """One row per required name: whether the frame has it (case-sensitive)."""
    present = set(columns)
    rows = [(c, c in present) for c in required]
    return spark.createDataFrame(rows, "column_name string, present boolean")


def profile_with_keys(df: DataFrame, season_col: str | None, key: list[str] | None) -> DataFrame:
    """``profile`` plus ``distinct_keys`` per season when the duplicate key is (id, season).

    Distinct (id, season) pairs are the sum over seasons of distinct ids, so
    the duplicate check rides on the same single pass.
    """
    types = [(f.name, f.dataType) for f in df.schema.fields]
    aggs = [F.count(F.lit(1)).alias("rows")]
    aggs += [F.count_if(is_missing(n, t)).alias(f"m{i}") for i, (n, t) in enumerate(types)]
    if key and season_col and season_col in key:
        ids = [k for k in key if k != season_col]
        aggs.append(F.count_distinct(F.struct(*[F.col(f"`{k}`") for k in ids])).alias("distinct_keys"))
    if season_col is None:
        return df.agg(*aggs).withColumn("season", F.lit(None).cast("bigint"))
    return df.groupBy(F.col(f"`{season_col}`").cast("bigint").alias("season")).agg(*aggs)


def evaluate(table_name: str, columns: list[str], seasons: list[dict], expect: Expectations,
             distinct_keys: int | None) -> list[tuple]:
    """Findings from a collected profile (one dict per season; plain Python, no data rows)."""
    out: list[tuple] = []
    total = sum(s["rows"] for s in seasons)
    out.append((table_name, "shape", None, float(total), None, FAIL if total == 0 else INFO))
    if total > 0:
        present = {s["season"]: s["rows"] for s in seasons if s["season"] is not None}
        if expect.season_column(columns) and expect.expected_seasons:
            start, end = expect.expected_seasons
            for y in range(start, end + 1):
                if y not in present:
                    out.append((table_name, "missing_season", str(y), 0.0, None, FAIL))
            for y in sorted(present):
                if not start <= y <= end:
                    out.append((table_name, "extra_season", str(y), float(present[y]), None, INFO))
            for y in sorted(present):
                if present[y] < expect.min_rows_per_season:
                    out.append((table_name, "low_season", str(y), float(present[y]),
                                float(expect.min_rows_per_season), FAIL))
        for c in expect.required_columns:
            if c not in set(columns):
                out.append((table_name, "missing_column", c, 0.0, None, FAIL))
        nulls = [(100.0 * sum(s[f"m{i}"] for s in seasons) / total, c) for i, c in enumerate(columns)]
        over = sorted((x for x in nulls if x[0] > expect.max_null_pct), key=lambda x: (-x[0], x[1]))
        for pct_value, c in over[:10]:
            out.append((table_name, "high_null", c, pct_value, float(expect.max_null_pct), INFO))
        if distinct_keys is not None:
            out.append((table_name, "duplicates", None, float(total - distinct_keys), None, INFO))
        changed = sum(1 for a, b in zip(columns, sanitize_names(columns)) if a != b)
        out.append((table_name, "renames", None, float(changed), None, INFO))
    fails = sum(1 for r in out if r[5] == FAIL)
    out.append((table_name, "verdict", None, 1.0 if fails == 0 else 0.0, None, INFO))
    return out


def validation_findings(df: DataFrame, table_name: str, expect: Expectations) -> DataFrame:
    """All findings for one table, and a verdict row.

    Checks: shape (empty fails, and then nothing else is checked), missing
    and extra seasons, low seasons, missing required columns, high null
    rates (worst ten, never failing), duplicate keys (never failing) and the
    number of columns sanitizing renames. The verdict row observes 1 when
    no finding fails, else 0.

    One distributed pass computes the per-season profile; only that
    aggregate (a row per season) reaches the driver, where the rules are
    applied.
    """
    spark = df.sparkSession
    columns = df.columns
    season_col = expect.season_column(columns)
    key = expect.key(columns)
    # Plain names, since names that differ only in case are ambiguous until they are published.
    plain = {c: f"c{i}" for i, c in enumerate(columns)}
    df = df.toDF(*plain.values())
    season_col, key = plain.get(season_col), key and [plain[k] for k in key]
    seasons = [r.asDict() for r in profile_with_keys(df, season_col, key).collect()]
    distinct = None
    if key:
        if season_col and season_col in key:
            distinct = sum(s["distinct_keys"] for s in seasons)
        else:
            distinct = duplicate_keys(df, key).first()["distinct_keys"]
    return spark.createDataFrame(evaluate(table_name, columns, seasons, expect, distinct), FINDINGS_SCHEMA)


def verdict_passes(findings: DataFrame) -> bool:
    """True when the verdict row observes 1."""
    row = findings.where(F.col("check") == "verdict").select("observed").first()
    return bool(row and row[0] == 1)
