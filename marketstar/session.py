"""Session-level helpers: recommended settings and the shared work folder.

Every job that writes (the warehouse, staging tables, checkpoints that cut
lineage, streaming state) writes under one shared folder.  On a cluster that
folder is the one named by ``spark.checkpoint.dir``, which all executors can
reach.  Only a local-mode session without that setting gets a fresh private
folder, as in unit tests; a cluster session without it is an error, because a
machine-local folder would lose data when an executor is lost.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

PACKAGE_FOLDER = "marketstar"

# SQL settings the jobs are designed for; all can be changed at runtime.
RECOMMENDED_SQL_CONF = {
    # Re-plan joins and shuffles from runtime sizes: broadcast a join side
    # only when its measured size is under the threshold, coalesce small
    # shuffle partitions, and split skewed ones (a hot seller or state).
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    # Decimal arithmetic must fail loudly rather than turn into NULL.
    "spark.sql.ansi.enabled": "true",
}

ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def configure(spark: SparkSession) -> SparkSession:
    """Apply :data:`RECOMMENDED_SQL_CONF` to a session and return it."""
    for key, value in RECOMMENDED_SQL_CONF.items():
        spark.conf.set(key, value)
    return spark


def use_rocksdb_state(spark: SparkSession) -> SparkSession:
    """Keep streaming join and aggregation state in RocksDB on local disk, off the JVM heap.

    For streaming queries of your own whose state outgrows executor memory; the
    library's streaming loads keep none.  Call it before a stream first starts:
    a checkpoint keeps the state store it was created with.
    On small state the default in-memory store is faster.
    """
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_STATE_STORE)
    return spark


@contextmanager
def smaller_scans(spark: SparkSession, megabytes: int = 32) -> Iterator[None]:
    """Let each task of the jobs run meanwhile read at most this much of the stored files.

    For jobs that sort what they read: rows take several times their stored size in memory.
    """
    name = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(name)
    to_bytes = spark.sparkContext._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    spark.conf.set(name, str(min(to_bytes(before), megabytes << 20)))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set up if needed.

    Reads ``spark.checkpoint.dir``; if unset, uses the folder the context
    already checkpoints to.  A local session with neither gets a new
    temporary folder.  ``DataFrame.checkpoint`` then writes there too.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    current = sc.getCheckpointDir()
    if configured:
        if not current:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if current:
        return current.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    folder = tempfile.mkdtemp(prefix="marketstar-")
    sc.setCheckpointDir(folder)
    return folder


def work_root(spark: SparkSession) -> str:
    """Folder for this library's tables, inside the shared checkpoint folder."""
    return f"{checkpoint_dir(spark)}/{PACKAGE_FOLDER}"


class ScratchFolder:
    """A new folder in the shared work folder for one run's intermediate tables."""

    def __init__(self, spark: SparkSession):
        self._context = spark.sparkContext
        self.path = f"{work_root(spark)}/scratch/{uuid.uuid4().hex}"

    def remove(self) -> None:
        """Delete the folder with all that was written into it."""
        folder = self._context._jvm.org.apache.hadoop.fs.Path(self.path)
        folder.getFileSystem(self._context._jsc.hadoopConfiguration()).delete(folder, True)
