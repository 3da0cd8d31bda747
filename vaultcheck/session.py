"""Spark session settings and the shared work folder.

Jobs that write (histories, reports, stream checkpoints, lineage cuts) need a folder
every executor can reach. On a cluster that is the folder named by
``spark.checkpoint.dir``; the library reads it from the session and never picks a
machine-local folder itself, except for a ``local[...]`` master where the driver
is the only machine.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings that matter for the checks at scale. Adaptive execution coalesces the
# many small shuffle partitions of metadata-sized results and splits skewed join
# partitions (a placeholder person can own a large share of a satellite).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Remove a checkpoint's files once its data is no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Per-key state of streams can outgrow executor memory; this store keeps it on disk.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "vaultcheck",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and written tables.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder). When
    neither is set, a local session gets a fresh temporary folder; a cluster
    session raises, because a machine-local folder would not be shared.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="vaultcheck-"))
    return sc.getCheckpointDir()


def storage_root(spark: SparkSession) -> str:
    """The configured shared folder itself, the same in every session.

    Spark's own checkpoint folder has a new name in each session, so what must outlive one
    (histories, reports, stream progress) is kept beside it.
    """
    configured = (spark.conf.get("spark.checkpoint.dir", None)
                  or spark.sparkContext.getConf().get("spark.checkpoint.dir"))
    return configured or shared_dir(spark)


def warehouse_path(spark: SparkSession, warehouse_dir: str, *parts: str) -> str:
    """A lasting path for one warehouse's results."""
    key = hashlib.sha1(warehouse_dir.rstrip("/").encode()).hexdigest()[:16]
    return work_path(spark, *parts, key)


def work_path(spark: SparkSession, *parts: str, fresh: bool = False) -> str:
    """A path below the storage root; ``fresh`` adds a unique leaf for one run."""
    root = storage_root(spark).rstrip("/")
    path = "/".join([root, "vaultcheck", *parts])
    if fresh:
        path = f"{path}/{uuid.uuid4().hex}"
    return path


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python file APIs can read a local path."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path
