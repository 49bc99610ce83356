"""Spark session defaults and shared storage locations.

Jobs that publish tables (new versions, append-only tables, outboxes, reports)
write below one *warehouse* folder. On a cluster it must be shared storage:
it is read from ``spark.eventlens.warehouse`` or, failing that, derived from
the checkpoint folder the cluster names in ``spark.checkpoint.dir``. Only a
local-mode session that has neither gets a fresh private temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession

WAREHOUSE_CONF = "spark.eventlens.warehouse"


def build_session(master: str | None = None, app_name: str = "eventlens",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the library relies on.

    The session time zone is pinned to UTC so that formatting naive
    wall-clock timestamps never shifts them across a daylight-saving gap.
    """
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        # Pages can be tens of kilobytes each; keep Arrow batches to Python small.
        "spark.sql.execution.arrow.maxRecordsPerBatch": "1000",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        # Streaming state lives in RocksDB (off-heap, spills to local disk) and is
        # committed as change logs rather than full snapshots per micro-batch.
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        # No extra micro-batch only to move a watermark; state is evicted with the next data.
        "spark.sql.streaming.noDataMicroBatches.enabled": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        b = b.config(k, v)
    return b.getOrCreate()


SESSION_DEFAULTS = {
    # Catalog times are naive wall-clock values; formatting and parsing them
    # in UTC never moves them across a daylight-saving gap.
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    # Shuffled bytes of short rows take about ten times the memory once a task aggregates or sorts them.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A Python process holds a batch several times over, and an executor has one process per core.
    "spark.sql.execution.arrow.maxBytesPerBatch": "16m",
    # Streaming state grows with the log: keep it on disk, not on the heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}


# On a cluster, AQE sizes post-shuffle partitions by bytes (the configured
# shuffle partition count is then only an upper bound); in local mode it keeps
# at least one partition per core, since the data of a local run is small.
CLUSTER_DEFAULTS = {"spark.sql.adaptive.coalescePartitions.parallelismFirst": "false"}


def ensure_session_defaults(spark: SparkSession) -> None:
    """Apply the runtime settings the jobs rely on to a session built elsewhere."""
    wanted = dict(SESSION_DEFAULTS)
    if not _is_local(spark):
        wanted.update(CLUSTER_DEFAULTS)
    for k, v in wanted.items():
        if spark.conf.get(k, None) != v:
            spark.conf.set(k, v)


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set up only where the cluster named none."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if not conf_dir:
        if not _is_local(spark):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        conf_dir = tempfile.mkdtemp(prefix="eventlens-ckpt-")
    sc.setCheckpointDir(conf_dir)
    return sc.getCheckpointDir() or conf_dir


def warehouse_dir(spark: SparkSession) -> str:
    """Root folder of the tables this library publishes."""
    explicit = spark.conf.get(WAREHOUSE_CONF, None)
    if explicit:
        return explicit.rstrip("/")
    root = checkpoint_dir(spark).rstrip("/")
    wh = root + "/eventlens-warehouse"
    spark.conf.set(WAREHOUSE_CONF, wh)
    return wh


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, below the warehouse."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{warehouse_dir(spark)}/runs/{job}/{stamp}-{uuid.uuid4().hex[:8]}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so local helpers (tests, reports) can open a path."""
    if path.startswith("file:"):
        path = path[5:]
        while path.startswith("//"):
            path = path[1:]
    return os.path.abspath(path)
