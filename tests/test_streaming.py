import tempfile

import pytest

from arrival_script import  batch_rows
from helpers import  log_frame, txn

from ledgerlight.operators.attribution import attribution
from ledgerlight.operators.versions import decoded_accounts, decoded_transactions
from ledgerlight.plans import batch


def _land(spark, folder, step):
    t, a = batch_rows(step)
    log_frame(spark, t).coalesce(1).write.mode("append").parquet(f"{folder}/landing/txn")
    log_frame(spark, a).coalesce(1).write.mode("append").parquet(f"{folder}/landing/accounts")


def test_publishing_twice_keeps_the_runs_apart(spark, small):
    folder = tempfile.mkdtemp(prefix="publish-")
    accounts = spark.read.parquet(f"{small}/account_rows.parquet").count()
    assert [batch.publish_accounts(spark, small, folder).count() for _ in range(2)] == [accounts, accounts]
