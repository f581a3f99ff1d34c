"""Session settings the jobs rely on, and the shared folder for durable state.

The jobs compare wall-clock timestamps, so the session zone must be UTC. Joins are
left to adaptive execution: a dimension is broadcast only after its shuffle stage
has run and its measured size is under ``ADAPTIVE_BROADCAST_BYTES``; the static,
estimate-based broadcast is switched off. Skewed join partitions (one busy account
can hold a large share of all transactions) are split at run time.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

ADAPTIVE_BROADCAST_BYTES = 64 * 1024 * 1024

JOB_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64MB",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": str(ADAPTIVE_BROADCAST_BYTES),
    # A payload that repeats a field name still counts as an object.
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# Streaming state lives in RocksDB on local disk, with only changes written at each
# commit, so an unbounded join state costs disk rather than heap and commits stay short.
STREAM_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Counting the stored rows takes a lookup before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings every job of this library expects."""
    for key, value in JOB_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    for key, value in STREAM_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The folder, visible to every executor, for checkpoints and written tables.

    It is the session's ``spark.checkpoint.dir``. Only a local session without that
    setting gets a fresh private folder; on a cluster the setting is required,
    because a machine-local folder would vanish with the machine.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    current = sc.getCheckpointDir()
    if current:
        return current
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    folder = tempfile.mkdtemp(prefix="ledgerlight-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared folder for one run of one job."""
    base = shared_dir(spark)
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex}"
