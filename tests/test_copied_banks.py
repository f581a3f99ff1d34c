"""Copies of the bank for trials: logs without personal data, and a test bank of any size."""

import hashlib
import hmac
import json
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from ledgerlight.functions.decode import ACCOUNT_FIELDS, TRANSACTION_FIELDS
from ledgerlight.operators.pseudonyms import keyed_hash, pseudonymised
from ledgerlight.operators.versions import decoded_accounts, decoded_transactions
from ledgerlight.plans import batch

PLACE = ["topic", "msg_partition", "msg_offset", "ingest_time"]
PERSONAL = ["transaction_id", "account_id", "account_name", "email"]


def by_place(decoded):
    return {tuple(row[c] for c in PLACE): row for row in decoded.collect()}


def assert_like_the_original(original, copy):
    """Same places, statuses and values; stand-ins one to one. Returns the stand-ins by field."""
    before, after = by_place(original), by_place(copy)
    assert before.keys() == after.keys()
    stand_ins = {}
    for place, old in before.items():
        new = after[place]
        assert new.status == old.status, old
        for name in (c for c in original.columns if c not in [*PLACE, "value", "status"]):
            if name not in PERSONAL or old[name] is None:
                assert new[name] == old[name], (name, old)
            else:
                assert stand_ins.setdefault((name, old[name]), new[name]) == new[name] != old[name]
        if old.status == "empty":
            assert new.value == old.value
    for field in PERSONAL:
        given = [new for (name, _), new in stand_ins.items() if name == field]
        assert len(set(given)) == len(given)
    return stand_ins


# Made-up payloads: every decode status, odd texts, long and broken values.
TXNS = [
    b'{"transaction_id":"11111111-2222-3333-4444-555555555555","account_id":"A1","amount":9999999999999.99,"datetime_occured":"2024-01-01 10:00:00.1239","iban":"DE1"}',
    b'{"transaction_id":"t","account_id":"","transaction_type":{"a":1},"amount":"1,234.565","datetime_occured":"0002-01-01 00:00:00"}',
    b'{"transaction_id":"t","amount":"Jane Doe","datetime_occured":"2024-01-01 10:00:00"}',
    b'{"transaction_id":"t","amount":-0.0,"datetime_occured":"Jane"}', b'{"transaction_id":"t","amount":"Jane"}',
    b'{"account_id":"A1","amount":5}', b"{}", b"", None, b"null", b"Jane Doe", b"\xff\xfe", b'{"transaction_id":"t"} Jane', b"[1]",
]
ACCTS = [
    json.dumps({"account_id": "A1", "account_name": "Jane é", "email": "jane@example.org", "balance": 0.01, "account_type": "x"}).encode(),
    json.dumps({"account_id": "A2", "account_name": "J" * 256, "email": "\U0001f600" * 255, "balance": "Jane"}).encode(),
    json.dumps({"account_id": "A3", "account_name": "J" * 256, "email": "j" * 300, "created_at": "Jane"}).encode(), b'{"account_name":"Jane"}',
]


def test_keyed_hash_is_hmac(spark):
    row = spark.range(1).select(keyed_hash("made-up secret", F.lit("message").cast("binary")).alias("h")).first()
    assert row.h == hmac.new(hashlib.sha256(b"made-up secret").digest(), b"message", "sha256").hexdigest()


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_jobs_find_the_same_in_the_copied_logs(spark, data_dir, tmp_path, tables):
    original = f"{data_dir}/{tables}"
    copied = batch.pseudonymised_logs(spark, original, secret="made-up secret", destination=str(tmp_path))
    folder = str(next(tmp_path.iterdir()))
    assert copied.count() == batch.decode_transactions(spark, original).count() + batch.decode_accounts(spark, original).count()
    for job in (batch.decode_transactions, batch.decode_accounts):
        before, after = (job(spark, place).withColumn("topic", F.lit("")).withColumn("value", F.lit(b"")) for place in (original, folder))
        assert_like_the_original(before.filter("status != 'empty'"), after.filter("status != 'empty'"))
    assert sorted(batch.check_domains(spark, original).collect()) == sorted(batch.check_domains(spark, folder).collect())
    shown = ["transaction_type", "amount", "currency", "transaction_status", "datetime_occured", "risk_score", F.col("account_name").isNull()]
    results = [sorted(map(str, batch.attributed(spark, place).select(*shown).collect())) for place in (original, folder)]
    assert results[0] == results[1]


def test_test_bank(spark, small, tmp_path):
    bank = batch.load_test_bank(spark, small, seed=4, factor=1.5, new_accounts=20, per_second=3, destination=str(tmp_path))
    folder = str(next(tmp_path.iterdir()))
    rows = bank.orderBy("seq").collect()
    records = batch.decode_transactions(spark, small).count()
    assert [row.seq for row in rows] == list(range(int(1.5 * records)))
    assert len({row.transaction_id for row in rows}) == len(rows)
    assert rows[7].datetime_occured == datetime(2026, 4, 1, 0, 0, 2)
    accounts = {row.account_id for row in spark.read.parquet(f"{folder}/account_rows.parquet").collect()}
    assert len(accounts) == spark.read.parquet(f"{small}/account_rows.parquet").count() + 20
    drawn = [row.account_id for row in rows]
    assert set(drawn) <= accounts and max(map(drawn.count, set(drawn))) < 12 * len(rows) / len(accounts) + 12
    for column in ("transaction_type", "currency", "transaction_status"):
        for share in bank.groupBy(column).count().collect():
            assert abs(share["count"] / len(rows) - 1 / 3) <= 3 / len(rows) ** 0.5
    decoded = batch.decode_transactions(spark, folder)
    assert decoded.filter("status != 'ok'").count() == 0
    assert sorted(decoded.select(*TRANSACTION_FIELDS).collect()) == sorted(bank.select(*TRANSACTION_FIELDS).collect())
    assert {row.account_id for row in batch.decode_accounts(spark, folder).select(*ACCOUNT_FIELDS).collect()} == accounts
    assert batch.attributed(spark, folder).filter("account_name IS NULL").count() == 0
    again = batch.load_test_bank(spark, small, seed=4, factor=1.5, new_accounts=20, per_second=3)
    assert again.repartition(7).orderBy("seq").collect() == rows
    assert batch.load_test_bank(spark, small, seed=5, factor=1.5, new_accounts=20, per_second=3).orderBy("seq").collect() != rows
