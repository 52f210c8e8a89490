"""Publishing tables to a catalog database of Parquet tables.

``Warehouse`` wraps one database. Writes go through Spark's table writer, so
any catalog (the built-in one, a Hive metastore, a lakehouse catalog)
works. Row counts of a write are captured with an ``Observation`` while the
write runs, so checking a load never recomputes its input.

A published table is a view of a stored one. Replacing it stores a new table
beside the old one, then points the view to it, so readers find either all old
rows or all new ones, and a write that fails changes nothing. ``release`` does
the same for several tables at once.
"""

from __future__ import annotations

import logging
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dugout.functions.names import sanitize_columns
from dugout.operators.compare import checksum
from dugout.session import scratch_root

log = logging.getLogger(__name__)

# Stored tables are named <table>__v<8 hex digits>; the view's property names the one it shows.
STORED = re.compile("__v[0-9a-f]{8}$")
STORED_IN = "stored_in"
# Database property listing the views that a release has yet to switch.
UNFINISHED = "unfinished_release"


@dataclass
class WriteReport:
    table: str
    rows_expected: int
    columns_expected: list[str]
    partitions: list | None = None


class Warehouse:
    """One catalog database holding the published tables."""

    def __init__(self, spark: SparkSession, database: str, location: str | None = None):
        self.spark = spark
        self.database = database
        self.location = location
        self.reports: dict[str, WriteReport] = {}
        self.findings: dict[str, DataFrame] = {}
        self.waiting: list[dict[str, str]] = []  # the stored tables of the open release, if there is one
        self.ensure()

    @classmethod
    def fresh(cls, spark: SparkSession, prefix: str = "dugout", root: str | None = None) -> "Warehouse":
        """A new, empty database under ``root`` (default: the session's warehouse folder)."""
        name = f"{prefix}_{uuid.uuid4().hex[:12]}"
        base = (root or scratch_root(spark)).rstrip("/")
        return cls(spark, name, f"{base}/{name}.db")

    def ensure(self) -> None:
        """Create the database if it's absent, and finish a release that was interrupted while it switched views."""
        loc = f" LOCATION '{self.location}'" if self.location else ""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}`{loc}")
        about = self.spark.sql(f"DESCRIBE DATABASE EXTENDED `{self.database}`").where("info_name = 'Properties'").first()
        left = re.search(rf"\({UNFINISHED},([^)]+)\)", about["info_value"]) if about else None
        if left:
            self._switch(dict(pair.split("=") for pair in left[1].split(" ")))

    def name(self, table: str) -> str:
        return f"`{self.database}`.`{table}`"

    def exists(self, table: str) -> bool:
        return any(table in w for w in self.waiting) or self.spark.catalog.tableExists(f"{self.database}.{table}")

    def stored(self, table: str) -> str:
        """Name of the stored table that holds a published table's rows."""
        if any(table in w for w in self.waiting):
            return self.waiting[0][table]
        if self.spark.catalog.getTable(f"{self.database}.{table}").tableType != "VIEW":
            return table
        return self.spark.sql(f"SHOW TBLPROPERTIES {self.name(table)} ('{STORED_IN}')").first()["value"]

    def for_session(self, spark: SparkSession) -> "Warehouse":
        """The same database seen from another session (e.g. a streaming batch's)."""
        other = Warehouse.__new__(Warehouse)
        other.spark, other.database, other.location = spark, self.database, self.location
        other.reports, other.findings, other.waiting = self.reports, self.findings, self.waiting
        return other

    def read(self, table: str) -> DataFrame:
        """Current contents; the file listing is refreshed, since other sessions may have written."""
        stored = self.stored(table)
        self.spark.catalog.refreshTable(f"{self.database}.{stored}")
        return self.spark.table(self.name(stored))

    def tables(self) -> list[str]:
        return sorted(t.name for t in self.spark.catalog.listTables(self.database) if not STORED.search(t.name))

    def size_bytes(self, table: str) -> int:
        """Size of the table's files; no rows are read."""
        stored = self.name(self.stored(table))
        self.spark.sql(f"ANALYZE TABLE {stored} COMPUTE STATISTICS NOSCAN")
        about = self.spark.sql(f"DESCRIBE TABLE EXTENDED {stored}")
        return int(about.where("col_name = 'Statistics'").first()["data_type"].split()[0])

    def partition_columns(self, table: str) -> list[str]:
        cols = self.spark.catalog.listColumns(f"{self.database}.{self.stored(table)}")
        return [c.name for c in cols if c.isPartition]

    def _show(self, table: str, stored: str) -> None:
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.name(table)} TBLPROPERTIES ('{STORED_IN}' = '{stored}') "
                       f"AS SELECT * FROM {self.name(stored)}")

    def _switch(self, stored: dict[str, str]) -> None:
        """Point each table's view to its new stored table, then drop the old ones.

        The list is noted in the database first, in one step. From then on the
        release counts: if this stops half-way, opening the database does the rest.
        """
        self.spark.sql(f"ALTER DATABASE `{self.database}` SET DBPROPERTIES "
                       f"('{UNFINISHED}' = '{' '.join(f'{t}={s}' for t, s in stored.items())}')")
        replaced = []
        for table, new in stored.items():
            if self.spark.catalog.tableExists(f"{self.database}.{table}"):
                old = self.stored(table)
                if old == table:  # a plain table from elsewhere makes room for the view
                    old = f"{table}__v{uuid.uuid4().hex[:8]}"
                    self.spark.sql(f"ALTER TABLE {self.name(table)} RENAME TO {self.name(old)}")
                replaced += [old] if old != new else []
            self._show(table, new)
        self.spark.sql(f"ALTER DATABASE `{self.database}` SET DBPROPERTIES ('{UNFINISHED}' = '')")
        for old in replaced:
            self.spark.sql(f"DROP TABLE IF EXISTS {self.name(old)}")

    @contextmanager
    def release(self) -> Iterator["Warehouse"]:
        """Tables replaced in this block appear together when it ends; if it fails, all stay as they were.

        Within the block this warehouse reads the new tables, so loads can be checked before
        anyone sees them. A release within another joins it. Appends and season overwrites of
        published tables aren't held back.
        """
        if self.waiting:
            yield self
            return
        waiting: dict[str, str] = {}
        self.waiting.append(waiting)
        try:
            yield self
        except BaseException:
            self.waiting.clear()
            for stored in waiting.values():
                self.spark.sql(f"DROP TABLE IF EXISTS {self.name(stored)}")
            raise
        self.waiting.clear()
        if waiting:
            self._switch(waiting)

    def _observed_write(self, df: DataFrame, table: str, write, partition_col: str | None = None) -> WriteReport:
        obs = Observation(f"write_{table}_{uuid.uuid4().hex[:6]}")
        metrics = [F.count(F.lit(1)).alias("rows")]
        if partition_col:
            # The partition values written, null included; bounded by the number of partitions.
            metrics.append(F.collect_set(F.struct(F.col(partition_col))).alias("partitions"))
        observed = df.observe(obs, *metrics)
        write(observed)
        got = obs.get
        report = WriteReport(table, int(got["rows"]), list(df.columns),
                             [value for (value,) in got["partitions"]] if partition_col else None)
        self.reports[table] = report
        return report

    def replace(self, df: DataFrame, table: str, partition_by: list[str] | None = None,
                sanitize: bool = True, fmt: str = "parquet", options: dict[str, str] | None = None) -> WriteReport:
        """Replace the table's rows and schema, with warehouse-safe names.

        ``fmt`` and ``options`` go to Spark's writer, so a connector can be named and set up.
        The table keeps its old rows until the new ones are stored, so a failed write
        leaves it as it was, and it may be replaced by a frame that reads it.
        """
        out = sanitize_columns(df) if sanitize else df
        target = f"{table}__v{uuid.uuid4().hex[:8]}"

        def write(frame: DataFrame) -> None:
            w = frame.write.format(fmt).options(**(options or {}))
            if partition_by:
                w = w.partitionBy(*partition_by)
            w.saveAsTable(self.name(target))

        part = partition_by[0] if partition_by and len(partition_by) == 1 else None
        report = self._observed_write(out, table, write, part)
        if self.waiting:
            before = self.waiting[0].get(table)
            self.waiting[0][table] = target
            if before:
                self.spark.sql(f"DROP TABLE {self.name(before)}")
        else:
            self._switch({table: target})
        return report

    def replace_partitions(self, df: DataFrame, table: str, partition_col: str) -> WriteReport:
        """Overwrite only the partitions present in ``df``; all others stay as they were.

        Uses ``insertInto`` with the session in dynamic partition-overwrite
        mode (a writer-level option is not enough for catalog tables). A new
        table is created partitioned by ``partition_col``. Columns may differ
        from the table's, as for ``append``.
        """
        if not self.exists(table):
            return self.replace(df, table, partition_by=[partition_col], sanitize=False)
        fitted = self._fit(df, table)
        conf_key = "spark.sql.sources.partitionOverwriteMode"
        previous = self.spark.conf.get(conf_key)
        self.spark.conf.set(conf_key, "dynamic")
        try:
            return self._observed_write(
                fitted, table, lambda frame: frame.write.insertInto(self.name(self.stored(table)), overwrite=True),
                partition_col)
        finally:
            self.spark.conf.set(conf_key, previous)

    def _fit(self, df: DataFrame, table: str) -> DataFrame:
        """``df`` with the stored table's columns, after adding to the table any that it lacks."""
        have = set(self.read(table).columns)
        new = [f for f in df.schema.fields if f.name not in have]
        if new:
            cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in new)
            stored = self.stored(table)
            self.spark.sql(f"ALTER TABLE {self.name(stored)} ADD COLUMNS ({cols})")
            if stored != table and not any(table in w for w in self.waiting):
                self._show(table, stored)
        given = {f.name: f.dataType for f in df.schema.fields}

        def fitted(f: T.StructField) -> Column:
            if f.name not in given:
                return F.lit(None).cast(f.dataType)
            value = F.col(f"`{f.name}`")
            if given[f.name] == f.dataType or isinstance(f.dataType, T.StringType):
                return value.cast(f.dataType)
            stored = value.try_cast(f.dataType)
            refusal = F.concat(F.lit(f"{table}.{f.name} is {f.dataType.simpleString()} and can't hold "), value.cast("string"))
            return F.when(value.isNull() | stored.cast(given[f.name]).eqNullSafe(value), stored) \
                .otherwise(F.raise_error(refusal).cast(f.dataType))

        return df.select(*[fitted(f).alias(f.name) for f in self.read(table).schema.fields])

    def drop_partitions(self, table: str, column: str, values: list) -> None:
        """Remove whole partitions (used when a replaced season has no rows left)."""
        for v in values:
            literal = "NULL" if v is None else repr(v)
            self.spark.sql(f"ALTER TABLE {self.name(self.stored(table))} DROP IF EXISTS PARTITION (`{column}` = {literal})")

    def append(self, df: DataFrame, table: str, partition_by: list[str] | None = None) -> WriteReport:
        """Append rows, first adding to the table any column it lacks.

        Columns the input lacks are padded with typed nulls. Existing rows are
        never rewritten; new columns read as null in them. A value that the
        table's column type can't hold exactly fails the write.
        """
        if not self.exists(table):
            return self.replace(df, table, partition_by=partition_by, sanitize=False)
        return self._observed_write(self._fit(df, table), table,
                                    lambda frame: frame.write.insertInto(self.name(self.stored(table))))

    def copy(self, source: str, target: str, force: bool = False, dry_run: bool = False) -> DataFrame:
        """Copy a table with its partitioning, guarded, and verify every value.

        Refuses an absent source and a copy onto itself. Writes nothing when
        the target exists without ``force`` or on a dry run. The copy shows
        only if its row count and the checksum of all its rows equal the
        source's; otherwise this raises and the target stays as it was.
        """
        if source == target:
            raise ValueError("refusing to copy a table onto itself")
        if not self.exists(source):
            raise ValueError(f"source table {source} does not exist")
        src = self.read(source)
        if dry_run or (self.exists(target) and not force):
            action = "dry_run" if dry_run else "skipped_exists"
            source_rows, target_rows = src.count(), self.read(target).count() if self.exists(target) else 0
        else:
            wanted = src.agg(*checksum(src)).first()
            with self.release():
                self.replace(src, target, partition_by=self.partition_columns(source) or None, sanitize=False)
                written = self.read(target)
                found = written.agg(*checksum(written)).first()
                if found != wanted:
                    raise RuntimeError(f"copy of {source} to {target} differs: {wanted.rows} rows became {found.rows}, or values changed")
            source_rows, target_rows, action = wanted.rows, found.rows, "copied"
        return self.spark.createDataFrame(
            [(source_rows, target_rows, action)], "source_rows bigint, target_rows bigint, action string")

    def post_load_check(self, table: str) -> DataFrame:
        """Compare the stored table with the frame last written to it by ``replace``.

        ``rows_expected`` was observed during the write; ``rows_written`` is
        counted from the table as stored.
        """
        report = self.reports[table]
        stored = self.read(table)
        written_cols = stored.columns
        rows_written = stored.count()
        log.info("%s: %s rows, %s bytes stored", table, rows_written, self.size_bytes(table))
        ok = (rows_written == report.rows_expected and len(written_cols) == len(report.columns_expected)
              and sorted(written_cols) == sorted(report.columns_expected))
        return self.spark.createDataFrame(
            [(table, report.rows_expected, rows_written, len(report.columns_expected), len(written_cols),
              ",".join(written_cols[:8]), ok)],
            "table_name string, rows_expected bigint, rows_written bigint, columns_expected bigint, "
            "columns_written bigint, first_columns string, ok boolean")

    def sizes(self) -> DataFrame:
        """Size in bytes of every table by name."""
        rows = [(t, self.size_bytes(t)) for t in self.tables()]
        return self.spark.createDataFrame(rows, "table_name string, size_bytes bigint")

    def summary(self) -> DataFrame:
        """Rows and columns of every table by name, plus a total row; sizes are logged."""
        names = self.tables()
        for t in names:
            log.info("%s: %s bytes", t, self.size_bytes(t))
        schema = "table_name string, is_total boolean, rows bigint, columns bigint, n_tables bigint"
        if not names:
            return self.spark.createDataFrame([(None, True, 0, 0, 0)], schema)
        per_table = None
        for t in names:
            part = self.read(t).agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(t).alias("table_name"), F.lit(False).alias("is_total"), "rows",
                F.lit(len(self.read(t).columns)).cast("bigint").alias("columns"),
                F.lit(None).cast("bigint").alias("n_tables"))
            per_table = part if per_table is None else per_table.unionByName(part)
        total = per_table.agg(F.sum("rows").alias("rows"), F.sum("columns").alias("columns"),
                              F.count(F.lit(1)).alias("n_tables")).select(
            F.lit(None).cast("string").alias("table_name"), F.lit(True).alias("is_total"),
            F.col("rows").cast("bigint"), F.col("columns").cast("bigint"), F.col("n_tables").cast("bigint"))
        return per_table.unionByName(total)
