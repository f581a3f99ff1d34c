"""The event-time watermark of the transaction stream, tracked as it is read.

The stream carries a watermark of the greatest event time seen minus the delay;
Spark reports it in each micro-batch's progress. The job also stores each ok
record's key and event time, so once drained the final watermark and the number of
records behind it are computed exactly, independent of how input was batched.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlight import session
from ledgerlight.functions.decode import decode_transaction_columns
from ledgerlight.operators.arrival import watermark_summary
from ledgerlight.sinks import store
from ledgerlight.sources.topics import BrokerTopic
from ledgerlight.streaming.attribution import stream_topic

SEEN_SCHEMA = T.StructType(
    [
        T.StructField("msg_partition", T.IntegerType()),
        T.StructField("msg_offset", T.LongType()),
        T.StructField("datetime_occured", T.TimestampType()),
    ]
)


@dataclass
class WatermarkJob:
    txn_source: str | BrokerTopic
    target: str
    checkpoint: str
    delay_seconds: int = 15
    job_name: str = "event-watermark-job"
    max_files_per_trigger: int | None = None

    def start(self, spark: SparkSession):
        session.configure(spark)
        txns = stream_topic(spark, self.txn_source, self.max_files_per_trigger)
        ok = decode_transaction_columns(txns).filter(F.col("status") == "ok")
        tracked = ok.withWatermark("datetime_occured", f"{self.delay_seconds} seconds").select(
            "msg_partition", "msg_offset", "datetime_occured"
        )
        return (
            tracked.writeStream.queryName(self.job_name)
            .option("checkpointLocation", self.checkpoint)
            .foreachBatch(lambda df, batch_id: store.write_batch(df, self.target, batch_id))
            .trigger(availableNow=True)
            .start()
        )

    def run_until_drained(self, spark: SparkSession) -> None:
        self.start(spark).awaitTermination()

    def result(self, spark: SparkSession) -> DataFrame:
        seen = store.read_versions(spark, self.target, SEEN_SCHEMA).dropDuplicates(["msg_partition", "msg_offset"])
        return watermark_summary(seen, self.delay_seconds)
