import os
import time
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from dugout.session import brief_shuffles, ensure_checkpoint_dir, materialize, remove_materialized, scratch_root


def test_materialize_round_trip_and_cleanup(spark):
    df = spark.createDataFrame([(1, "a"), (2, None), (2, None)], "k long, v string")
    out = materialize(df, "roundtrip")
    assert sorted(out.collect(), key=lambda r: (r.k, r.v or "")) == sorted(
        df.collect(), key=lambda r: (r.k, r.v or ""))
    folder = out.inputFiles()[0].rsplit("/", 1)[0]
    assert "roundtrip-" in folder
    remove_materialized(out)
    local = folder.split(":", 1)[1].lstrip("/")
    assert not os.path.exists("/" + local)
    assert ensure_checkpoint_dir(spark)


def test_remove_refuses_other_folders(spark, sf001):
    table = spark.read.parquet(f"{sf001}/catcher_framing.parquet")
    with pytest.raises(ValueError):
        remove_materialized(table)


def test_cluster_without_a_warehouse_folder_uses_the_checkpoint_folder():
    context = SimpleNamespace(master="spark://host:7077", getCheckpointDir=lambda: "file:/shared/checkpoints/1")
    session = SimpleNamespace(sparkContext=context, conf={"spark.sql.warehouse.dir": f"file:{os.getcwd()}/spark-warehouse"})
    assert scratch_root(session) == "file:///shared/checkpoints/1"
    session.conf["spark.sql.warehouse.dir"] = "hdfs://host/warehouse/"
    assert scratch_root(session) == "hdfs://host/warehouse"


def test_shuffle_files_go_when_a_query_ends(spark):
    def shuffled() -> set[Path]:
        manager = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
        return {p for folder in manager.localDirs() for p in Path(folder.getPath()).rglob("shuffle_*.data")}

    before = shuffled()
    with brief_shuffles(spark):
        counts = materialize(spark.range(1000).groupBy(F.col("id") % 10).count(), "brief")
    deadline = time.time() + 20  # files are removed in the background
    while shuffled() - before and time.time() < deadline:
        time.sleep(0.1)
    assert not shuffled() - before
    assert counts.count() == 10
    assert spark.conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled") == "false"
