"""Payloads and values at the edge of what the jobs accept. All of them are made up for the test."""

from datetime import datetime

from pyspark.sql import functions as F

from ledgerlight.functions.decode import decode_account_columns, decode_transaction_columns
from ledgerlight.operators.arrival import late_records
from ledgerlight.operators.joins import BUCKET, salted_sides
from ledgerlight.functions.scoring import Rule, with_risk_score

GOOD = '{"transaction_id":"t","amount":1,"datetime_occured":"2026-03-01 00:00:00"}'


def log_of(spark, payloads):
    rows = [("bank_transactions", 0, n, datetime(2026, 3, 1), p.encode()) for n, p in enumerate(payloads)]
    return spark.createDataFrame(rows, "topic string, msg_partition int, msg_offset long, ingest_time timestamp, value binary")


def statuses(spark, payloads):
    return [r.status for r in decode_transaction_columns(log_of(spark, payloads)).orderBy("msg_offset").collect()]


AMOUNTS = {
    "1.00499999999999999999999": "1.00",
    '"1.00499999999999999999999"': "1.00",
    "0.01499999999999999999999": "0.01",
    "12345678.00499999999999999999": "12345678.00",
    "1.005": "1.01",
    "1.00500000000000000000001": "1.01",
    "-2.675": "-2.68",
    "9999999999999.99": "9999999999999.99",
    "9999999999999.995": None,
    "9999999999999.99499999999999999999": "9999999999999.99",
    "1234567890123456789": None,
    "100499999999999999999999e-23": "1.00",
    "1e3": "1000.00",
    '"1,234,567.895"': "1234567.90",
    '"5."': None,
    '".5"': None,
    '"+3"': None,
    '"007"': None,
    '"\u0663"': None,  # an Arabic digit
    '"1e400"': None,
    '"5\\n6"': None,
    '""': None,
}


def test_amounts_keep_all_their_digits(spark):
    payloads = [GOOD.replace('"amount":1', f'"amount":{text}') for text in AMOUNTS]
    rows = decode_transaction_columns(log_of(spark, payloads)).orderBy("msg_offset").collect()
    assert {text: row.amount and str(row.amount) for text, row in zip(AMOUNTS, rows)} == AMOUNTS
    assert [row.status for row in rows] == ["ok" if amount else "bad_field" for amount in AMOUNTS.values()]
    accounts = log_of(spark, [f'{{"account_id":"a","balance":{text}}}' for text in AMOUNTS])
    balances = decode_account_columns(accounts).orderBy("msg_offset").collect()
    assert [row.balance for row in balances] == [row.amount for row in rows]


def test_only_a_single_object_is_accepted(spark):
    payloads = [GOOD, f" {GOOD} ", GOOD + " garbage", GOOD + GOOD, f"{GOOD},{GOOD}", GOOD + "]", "[]", "null", "5", GOOD[:-1]]
    assert statuses(spark, payloads) == ["ok", "ok"] + ["malformed"] * 8


def test_event_times_of_any_century(spark):
    times = [datetime(2026, 1, 1), datetime(1500, 1, 1), datetime(9999, 1, 1), datetime(2026, 1, 1)]
    rows = [(datetime(2026, 3, 1, 0, 0, n), 0, n, f"t{n}", t) for n, t in enumerate(times)]
    log = spark.createDataFrame(
        rows, "ingest_time timestamp, msg_partition int, msg_offset long, transaction_id string, datetime_occured timestamp"
    )
    assert sorted(r.transaction_id for r in late_records(log).select("transaction_id").collect()) == ["t1", "t3"]


def test_rows_without_a_key_are_spread(spark):
    fact = spark.range(8000).select("id", F.when(F.col("id") % 2 == 0, F.col("id").cast("string")).alias("k"))
    salted, _ = salted_sides(fact, fact.select("k").distinct(), "k", "id", 8)
    sizes = [r["count"] for r in salted.filter("k IS NULL").groupBy(BUCKET).count().collect()]
    assert len(sizes) == 8 and max(sizes) < 2 * min(sizes)


def test_more_than_a_thousand_rules(spark):
    rules = [Rule(f"r{n}", "amount", ">", "5", 1) for n in range(1001)]
    row = spark.createDataFrame([(10,)], "amount int").select(F.col("amount").cast("decimal(15,2)").alias("amount"))
    assert with_risk_score(row, rules, cap=5000).first().risk_score == 1001
