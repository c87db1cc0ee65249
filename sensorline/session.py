"""Session helpers: table loading and the shared work folder."""

from __future__ import annotations

import math
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from sensorline.schemas import POSITION

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"
ROWS_PER_TASK = 1 << 18


def build_session(master: str = "local[*]", app_name: str = "sensorline", **conf: str) -> SparkSession:
    """A session with the settings the pipelines assume (UTC, AQE on, no UI)."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    )
    for key, value in conf.items():
        builder = builder.config(key.replace("_", "."), value)
    return builder.getOrCreate()


def table_path(base_dir: str, name: str) -> str:
    """Location of one captured table (a Parquet file or folder) under base_dir."""
    return os.path.join(base_dir, f"{name}.parquet")


def load(spark: SparkSession, base_dir: str, name: str, rebalance: bool = True) -> DataFrame:
    """Batch read of one captured table.

    A table stored as a few large row groups yields fewer scan tasks than the
    cluster has cores, or tasks whose memory grows with the table, and every later
    operator in that stage inherits this. Such a scan is spread over at least the
    default parallelism, with about ROWS_PER_TASK rows a task at most; a table with
    enough splits is read as it is. Messages are spread by position, so finding the
    copies of a message needs no second shuffle.
    """
    df = spark.read.parquet(table_path(base_dir, name))
    if rebalance:
        tasks = max(spark.sparkContext.defaultParallelism, math.ceil(df.count() / ROWS_PER_TASK))
        if df.rdd.getNumPartitions() < tasks:
            df = df.repartition(tasks, *[c for c in POSITION if c in df.columns])
    return df


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and staged output.

    Uses the cluster's ``spark.checkpoint.dir`` (and makes it the folder for
    DataFrame.checkpoint). Only when none is configured (a local session) is a
    private temporary folder created for the purpose.
    """
    sc = spark.sparkContext
    current = spark.conf.get(CHECKPOINT_DIR_CONF, None) or _parent(sc.getCheckpointDir())
    if not current:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError(f"set {CHECKPOINT_DIR_CONF} to a folder that all executors share")
        current = tempfile.mkdtemp(prefix="sensorline-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(current)
    return current


def _parent(checkpoint_dir: str | None) -> str | None:
    # SparkContext.setCheckpointDir adds a unique sub-folder below the folder it was given.
    return None if not checkpoint_dir else checkpoint_dir.rstrip("/").rsplit("/", 1)[0]


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the work folder for one run of a job."""
    return os.path.join(work_dir(spark), f"{label}-{uuid.uuid4().hex[:12]}")
