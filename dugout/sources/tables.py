"""Access to the landed tables of one refresh, stored as Parquet by name."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs as pafs
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from dugout.operators.drift import union_drifting
from dugout.session import ship_package

# Landed tables by name. Each is one Parquet dataset ``<base>/<name>.parquet``.
PITCH_EVENTS = "pitch_events"
PLAYER_REGISTER = "player_register"
SEASON_BATTING = "season_batting"
SEASON_PITCHING = "season_pitching"
FIELDING_OAA = "fielding_oaa"
RUNNER_SPEED = "runner_speed"
CATCHER_POPTIME = "catcher_poptime"
CATCHER_FRAMING = "catcher_framing"
EXPECTED_STATS = "expected_stats"
PITCH_ARSENAL = "pitch_arsenal"
PARK_FACTOR_ROWS = "park_factor_rows"


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def with_session_timestamps(df: DataFrame) -> DataFrame:
    """Read wall-clock (zone-less) timestamps as session-zone timestamps.

    Landing tools write naive timestamps; the published tables use Spark's
    ``timestamp`` type so every consumer sees one type.
    """
    ntz = [f.name for f in df.schema.fields if isinstance(f.dataType, T.TimestampNTZType)]
    if not ntz:
        return df
    return df.select(
        *[F.col(f"`{c}`").cast("timestamp").alias(c) if c in ntz else F.col(f"`{c}`") for c in df.columns]
    )


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one landed table by name from ``base_dir``."""
    return with_session_timestamps(spark.read.parquet(table_path(base_dir, name)))


def has_table(spark: SparkSession, base_dir: str, name: str) -> bool:
    """Whether a table has landed in ``base_dir``."""
    try:
        spark.read.parquet(table_path(base_dir, name))
        return True
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return False


def file_schemas(paths: DataFrame) -> DataFrame:
    """The schema of each Parquet file in ``path`` as text, read from the files' footers in tasks.

    Null where the file system is one that only Spark can read.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            schemas = []
            for path in batch["path"].to_pylist():
                try:
                    fs, name = pafs.FileSystem.from_uri(re.sub("^file:/+", "file:///", path))
                except (ValueError, OSError):
                    schemas.append(None)
                else:
                    schemas.append(", ".join(f"{f.name}:{f.type}" for f in pq.read_schema(name, filesystem=fs)))
            yield batch.append_column("schema", pa.array(schemas, pa.string()))

    ship_package(paths.sparkSession)
    return paths.repartition(paths.sparkSession.sparkContext.defaultParallelism).mapInArrow(read, f"{paths.schema.simpleString()[7:-1]}, schema:string")


def read_drifting_folder(spark: SparkSession, folder: str) -> DataFrame:
    """All Parquet datasets of a folder as one table, though their columns and types differ.

    One job lists the files and reads a footer of each dataset. Datasets of one
    schema are scanned together; those with the most columns come first and set the column order.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option(
        "pathGlobFilter", "*.parquet").load(folder)
    below = F.regexp_extract("path", r"^(.*/[^/]+\.parquet)/[^/]+$", 1)
    datasets = files.groupBy(F.when(below != "", below).otherwise(F.col("path")).alias("dataset")).agg(F.min("path").alias("path"))
    by_schema: dict[str, list[str]] = {}
    for row in sorted(file_schemas(datasets).collect()):
        schema = row["schema"] or spark.read.parquet(row["dataset"]).schema.json()
        by_schema.setdefault(schema, []).append(row["dataset"])
    frames = [with_session_timestamps(spark.read.parquet(*paths)) for paths in by_schema.values()]
    return union_drifting(sorted(frames, key=lambda f: -len(f.columns)))
