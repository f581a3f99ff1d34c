"""The job's inputs, read from a folder of tables and decoded once per plan."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ledgerlight import session
from ledgerlight.operators import versions
from ledgerlight.sources.tables import read_table, table_path
from ledgerlight.sources.topics import read_log, spread_evenly

TXN_LOG = "txn_feed"
ACCOUNT_LOG = "account_feed"
ACCOUNT_TABLE = "account_rows"
METRICS = "metric_samples"
RULES = "score_rules"


@dataclass
class Inputs:
    """Lazily built DataFrames over one folder of tables."""

    spark: SparkSession
    tables_dir: str

    def __post_init__(self) -> None:
        session.configure(self.spark)

    def path(self, name: str) -> str:
        return table_path(self.tables_dir, name)

    @cached_property
    def txn_log(self) -> DataFrame:
        return spread_evenly(read_log(self.spark, self.path(TXN_LOG)))

    @cached_property
    def account_log(self) -> DataFrame:
        return spread_evenly(read_log(self.spark, self.path(ACCOUNT_LOG)))

    @cached_property
    def account_rows(self) -> DataFrame:
        return read_table(self.spark, self.tables_dir, ACCOUNT_TABLE)

    @cached_property
    def metric_samples(self) -> DataFrame:
        return read_table(self.spark, self.tables_dir, METRICS)

    @cached_property
    def score_rules(self) -> DataFrame:
        return read_table(self.spark, self.tables_dir, RULES)

    @cached_property
    def transactions(self) -> DataFrame:
        """Decoded transactions records, one per distinct record."""
        return versions.decoded_transactions(self.txn_log)

    @cached_property
    def transaction_rows(self) -> DataFrame:
        """Decoded transactions log rows, copies included (for latest/earliest results)."""
        return versions.decoded_transaction_rows(self.txn_log)

    @cached_property
    def account_rows_decoded(self) -> DataFrame:
        """Decoded accounts log rows, copies included (for latest/earliest results)."""
        return versions.decoded_account_rows(self.account_log)

    @cached_property
    def accounts(self) -> DataFrame:
        """Decoded accounts records, one per distinct record."""
        return versions.decoded_accounts(self.account_log)
