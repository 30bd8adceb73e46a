"""Session and scratch-space helpers.

Jobs that write (tables, exports, checkpoints) need a folder every executor
can reach.  The cluster names one in ``spark.checkpoint.dir``; we read it from
the running session.  Only a local-mode session with nothing configured gets a
private temporary folder, which is what tests and one-machine runs need.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


# Spark's built-in RocksDB state store: streaming state lives off the JVM heap.
ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def build_session(app_name: str = "tillroll", master: str | None = None,
                  shuffle_partitions: int | None = None, rocksdb_state: bool = True) -> SparkSession:
    """Create or reuse a session with the settings the jobs assume.

    Adaptive query execution is switched on so that shuffle partition counts
    are coalesced and skewed join partitions are split at run time.  Streaming
    state, of queries that have any, is kept in RocksDB unless
    ``rocksdb_state`` is false; a checkpoint must keep the state store it was
    started with.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    if rocksdb_state:
        builder = builder.config("spark.sql.streaming.stateStore.providerClass", ROCKSDB_STATE_STORE)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of the session.

    Reads ``spark.checkpoint.dir`` (or the folder already given to the
    SparkContext).  A local-mode session without one gets a fresh temporary
    folder; a cluster session without one is a configuration error, because a
    machine-local folder is not visible to executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="tillroll-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder name under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/tillroll/{purpose}-{uuid.uuid4().hex}"


def unique_table_name(prefix: str) -> str:
    """A catalog table name no earlier call has used."""
    return f"{prefix}_{uuid.uuid4().hex[:16]}"
