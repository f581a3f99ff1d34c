"""Broker message logs as DataFrames.

A topic log has one row per broker record: ``topic``, ``msg_partition``,
``msg_offset``, ``ingest_time`` (broker append time) and the raw ``value`` bytes.
The same shape comes from a captured log folder (Parquet) or, with the Kafka
connector on the class path, straight from the broker.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TRANSACTIONS_TOPIC = "bank_transactions"
ACCOUNTS_TOPIC = "accounts"

RECORD_KEY = ["msg_partition", "msg_offset"]

MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("msg_partition", T.IntegerType()),
        T.StructField("msg_offset", T.LongType()),
        T.StructField("ingest_time", T.TimestampType()),
        T.StructField("value", T.BinaryType()),
    ]
)


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """A captured topic log, one row per stored row (copies included)."""
    return spark.read.schema(MESSAGE_SCHEMA).parquet(path)


def spread_evenly(log: DataFrame) -> DataFrame:
    """Spread a log over all cores if its scan leaves most of the rows to a few tasks.

    Decoding JSON is the CPU-heavy step and runs in the scan stage. One task reads a whole
    Parquet row group, however large, and the other parts of its file hold no rows. A log
    captured as a few large row groups would therefore decode on a few cores; it is shuffled by
    record first, which also brings copies together for ``distinct_records``. Evenly stored
    logs are left as scanned.
    """
    return log.repartition(*RECORD_KEY) if _uneven(log) else log


def spread_stream(records: DataFrame, scanned: DataFrame) -> DataFrame:
    """A stream of ``records``, spread over all cores if the scan of ``scanned`` is uneven.

    A stream has no tasks to look at before it runs, so a scan of the same files stands for it.
    """
    cores = records.sparkSession.sparkContext.defaultParallelism
    return records.repartition(cores, *RECORD_KEY) if _uneven(scanned) else records


def _uneven(scanned: DataFrame) -> bool:
    """Whether one task of the scan holds over twice the rows that each core would have in an even one.

    Counting reads no column, only how many rows the files hold.
    """
    cores = scanned.sparkSession.sparkContext.defaultParallelism
    per_task = scanned.groupBy(F.spark_partition_id().alias("task")).agg(F.count(F.lit(1)).alias("rows"))
    most, total = per_task.agg(F.max("rows"), F.sum("rows")).first()
    return total is not None and most * cores > 2 * total


def distinct_records(log: DataFrame) -> DataFrame:
    """One row per broker record: rows equal in partition and offset are copies.

    Copies are identical rows, so removing whole-row duplicates is exact. Grouping
    on all columns, with no aggregate function, runs as a hash aggregation with
    map-side combining; keeping one row per (partition, offset) with ``first``
    would force a sort-based aggregation over the binary payload.
    """
    return log.distinct()


def stream_log(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A captured topic log folder read as a stream; new files become new micro-batches."""
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


@dataclass(frozen=True)
class BrokerTopic:
    """A topic to be read from the broker, with further options of the Kafka connector."""

    bootstrap_servers: str
    topic: str
    options: Mapping[str, str] = field(default_factory=dict)

    def reader_options(self) -> dict[str, str]:
        """Reading starts at the earliest offset; a restarted job goes on from its checkpoint."""
        return {
            "startingOffsets": "earliest",
            **self.options,
            "kafka.bootstrap.servers": self.bootstrap_servers,
            "subscribe": self.topic,
        }


def _in_log_shape(records: DataFrame) -> DataFrame:
    return records.select(
        F.col("topic"),
        F.col("partition").alias("msg_partition"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("ingest_time"),
        F.col("value"),
    )


def stream_broker(spark: SparkSession, source: BrokerTopic) -> DataFrame:
    """A topic streamed from the broker, in the log shape.

    Needs the Spark Kafka connector on the class path.
    """
    return _in_log_shape(spark.readStream.format("kafka").options(**source.reader_options()).load())


def read_topic(spark: SparkSession, source: str | BrokerTopic) -> DataFrame:
    """Everything a topic holds now, from the broker or from the path of captured files."""
    if isinstance(source, BrokerTopic):
        return _in_log_shape(spark.read.format("kafka").options(**source.reader_options()).load())
    return spread_evenly(read_log(spark, source))
