"""Spark session construction with settings the jobs rely on."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

# Settings every job assumes: adaptive execution (coalescing, skew joins),
# UTC wall clock for landed timestamps, no web UI.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(
    app_name: str = "dugout",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the package defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession, fallback_root: str | None = None) -> str:
    """Return the checkpoint directory, setting one only when none is configured.

    On a cluster the shared folder named by ``spark.checkpoint.dir`` is used
    as is. Only a local-mode session without that setting (a local run or a
    test) gets a fresh private folder under ``fallback_root`` or the system
    temporary folder; a cluster session without it is an error, because
    executors cannot share a folder local to one machine.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local") and fallback_root is None:
        raise ValueError("set spark.checkpoint.dir to a folder every executor can reach")
    root = fallback_root or tempfile.gettempdir()
    path = tempfile.mkdtemp(prefix="dugout-ckpt-", dir=root)
    sc.setCheckpointDir(path)
    return sc.getCheckpointDir()


def scratch_root(spark: SparkSession) -> str:
    """Shared folder for tables a job writes when the caller names none.

    This is the session's warehouse directory. A cluster session that names none has
    Spark's default, a folder of the machine that started it, which executors
    may not reach; its tables go to the checkpoint folder, which all share.
    """
    root = spark.conf.get("spark.sql.warehouse.dir")
    if not spark.sparkContext.master.startswith("local") and urlparse(root).path.rstrip("/") == f"{os.getcwd()}/spark-warehouse":
        root = ensure_checkpoint_dir(spark)
    if root.startswith("file:"):
        root = "file:///" + root[len("file:"):].lstrip("/")
    return root.rstrip("/")


_SHIPPED: set[tuple[str, str]] = set()


def ship_package(spark: SparkSession, package: str = "dugout") -> None:
    """Make a package importable in Python tasks by shipping it as a zip (like ``--py-files``).

    Needed wherever executors run this package's Python code (``mapInPandas``
    fetchers); shipped once per application.
    """
    import importlib
    import shutil

    sc = spark.sparkContext
    key = (sc.applicationId, package)
    if key in _SHIPPED:
        return
    module = importlib.import_module(package)
    pkg_dir = os.path.dirname(module.__file__)
    archive_dir = tempfile.mkdtemp(prefix="pyfiles-")
    archive = shutil.make_archive(os.path.join(archive_dir, package), "zip",
                                  root_dir=os.path.dirname(pkg_dir), base_dir=package)
    sc.addPyFile(archive)
    _SHIPPED.add(key)


def materialize(df: DataFrame, name: str, **options: str | int) -> DataFrame:
    """Write ``df`` once as Parquet under the checkpoint folder and read it back.

    Cuts lineage like ``checkpoint()`` but computes the plan only once (an
    eager checkpoint runs it twice unless it was persisted first), and the
    read-back carries exact file sizes, so Spark's size-checked broadcast
    decisions see the real size. The folder is ``<checkpoint dir>/<name>-<id>``;
    ``options`` go to the Parquet writer.
    """
    spark = df.sparkSession
    path = f"{ensure_checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
    df.write.options(**options).parquet(path)
    return spark.read.parquet(path)


@contextmanager
def brief_shuffles(spark: SparkSession) -> Iterator[None]:
    """Within this block, the shuffle files of a query go as soon as it ends.

    Otherwise they stay until Spark's driver happens to collect its garbage, and a job that
    writes many tables in turn holds the files of all its steps at once.
    """
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "true")
    try:
        yield
    finally:
        spark.conf.set(key, before)


def remove_materialized(df: DataFrame) -> None:
    """Delete the folder behind a frame returned by ``materialize`` (and only such a folder)."""
    spark = df.sparkSession
    root = urlparse(ensure_checkpoint_dir(spark)).path.rstrip("/") + "/"
    for path in df.inputFiles()[:1]:
        folder = path.rsplit("/", 1)[0]
        if not urlparse(folder).path.startswith(root):
            raise ValueError(f"not a materialized frame: {folder}")
        jvm = spark._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(folder)
        hpath.getFileSystem(spark._jsc.hadoopConfiguration()).delete(hpath, True)
