"""Continuous capture of both topics, so that any job can be replayed after the broker has dropped them.

Every record is stored as it was received, decodable or not. The file sink commits each
micro-batch once, so a replay or a restart adds nothing; records that the source itself
repeats are removed on reading. Each topic gets its own folder, which the other jobs take
as their source.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ledgerlight import session
from ledgerlight.sources.topics import BrokerTopic, distinct_records, read_log
from ledgerlight.streaming.attribution import stream_topic


@dataclass
class CaptureJob:
    txn_source: str | BrokerTopic
    account_source: str | BrokerTopic
    target: str
    checkpoint: str
    job_name: str = "topic-capture-job"
    max_files_per_trigger: int | None = None

    def folders(self) -> dict[str, str]:
        return {name: f"{self.target.rstrip('/')}/{name}" for name in ("transactions", "accounts")}

    def run_until_drained(self, spark: SparkSession) -> None:
        session.configure(spark)
        queries = [
            stream_topic(spark, source, self.max_files_per_trigger)
            .writeStream.queryName(f"{self.job_name}-{name}")
            .format("parquet")
            .option("path", folder)
            .option("checkpointLocation", f"{self.checkpoint.rstrip('/')}/{name}")
            .trigger(availableNow=True)
            .start()
            for source, (name, folder) in zip((self.txn_source, self.account_source), self.folders().items())
        ]
        for query in queries:
            query.awaitTermination()

    def records(self, spark: SparkSession) -> DataFrame:
        """All captured records, each once."""
        txns, accts = (distinct_records(read_log(spark, folder)) for folder in self.folders().values())
        return txns.unionByName(accts)
