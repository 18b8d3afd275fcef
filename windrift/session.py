"""Session and storage helpers shared by the jobs."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def build_session(master: str | None = None, app_name: str = "windrift",
                  shuffle_partitions: int | None = None, rocksdb_state: bool = True) -> SparkSession:
    """Create (or reuse) a session configured for the library.

    Event times are instants; the session zone is pinned to UTC so that
    rendered times and window bounds read the same everywhere.  Adaptive query
    execution stays on: it coalesces small shuffle partitions, splits skewed
    ones and turns joins into broadcasts only when a side proves small at run
    time.  With ``rocksdb_state`` stream state lives in RocksDB on local disk
    (checkpointed with each query) rather than on the JVM heap, so large
    de-duplication and window state fits.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    if rocksdb_state:
        builder = builder.config("spark.sql.streaming.stateStore.providerClass", ROCKSDB_STATE_STORE)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and job outputs.

    Read from ``spark.checkpoint.dir``.  Only a local session without that
    setting gets a fresh scratch folder of its own; a cluster session must name
    a shared folder, because executors on other machines cannot see a local one.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        sc = spark.sparkContext
        root = sc.getCheckpointDir() if hasattr(sc, "getCheckpointDir") else None
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="windrift-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of a job, under the checkpoint root."""
    return os.path.join(checkpoint_root(spark), "runs", f"{job}-{uuid.uuid4().hex[:12]}")
