"""Accounts as known at the time, payload fields, and captured topics; all payloads are made up."""

from datetime import timedelta, timezone
from helpers import BASE, acct, log_frame, log_rows, payload, txn

from ledgerlight import session
from ledgerlight.functions.decode import TRANSACTION_FIELDS
from ledgerlight.operators.attribution import point_in_time_attribution
from ledgerlight.operators.payloads import field_profile
from ledgerlight.operators.versions import decoded_account_rows, decoded_transaction_rows, decoded_transactions
from ledgerlight.plans import batch
from ledgerlight.sources.topics import BrokerTopic

START = BASE.replace(tzinfo=timezone.utc)


def test_transactions_take_the_account_known_at_their_time(spark):
    versions = [acct("a", "Old"), acct("a", "Old"), acct("a", None), acct("b", "Bo"), acct("a", "New")]
    accounts = log_rows("accounts", [payload(v) for v in versions], start=START, step_ms=10_000)
    # One busy account, whose transactions are spread over tasks: one each second from 5 s before its first version.
    times = [BASE + timedelta(seconds=s) for s in range(-5, 60)]
    txns = [txn(f"t{n}", "a", when=f"{t:%Y-%m-%d %H:%M:%S}") for n, t in enumerate(times)]
    txns += [txn("none", None), txn("unknown", "x"), txn("early", "b")]
    log = log_frame(spark, log_rows("bank_transactions", [payload(t) for t in txns], start=START))
    result = point_in_time_attribution(decoded_transaction_rows(log), decoded_account_rows(log_frame(spark, accounts)))
    got = {r.transaction_id: (r.account_version, r.account_name) for r in result.collect()}
    want = {"none": (None, None), "unknown": (None, None), "early": (None, None)}
    for n, second in enumerate(range(-5, 60)):
        want[f"t{n}"] = (None, None) if second < 0 else (1, "Old") if second < 20 else (2, None) if second < 40 else (3, "New")
    assert got == want


def test_point_in_time_keeps_every_transaction(spark, data_dir):
    tables = f"{data_dir}/odd"
    ids = [r.transaction_id for r in batch.point_in_time_attribution(spark, tables).collect()]
    assert sorted(ids) == sorted(r.transaction_id for r in batch.latest_transaction_versions(spark, tables).collect())


def test_payload_fields_and_types(spark):
    session.configure(spark)
    values = [
        b'{"transaction_id": "t1", "amount": 1.5, "tags": [1], "more": {"a": 1}, "new": true, "gone": null}',
        b'{"transaction_id": "t\\u00e922", "amount": "12", "amount ": 7, "twice": 1, "twice": 2}',
        b"[1]", b"", None, b'{"transaction_id": "lost"',
    ]
    decoded = decoded_transactions(log_frame(spark, log_rows("bank_transactions", values)))
    got = {(r.field_name, r.json_type): (r.records, r.declared, r.longest)
           for r in field_profile(decoded, "bank_transactions", TRANSACTION_FIELDS).collect()}
    assert got.pop(("twice", "number"))[0] >= 1
    assert got == {
        ("transaction_id", "string"): (2, True, 4), ("amount", "number"): (1, True, None), ("amount", "string"): (1, True, 2),
        ("amount ", "number"): (1, False, None), ("tags", "array"): (1, False, None), ("more", "object"): (1, False, None),
        ("new", "boolean"): (1, False, None), ("gone", "null"): (1, False, None),
    }


def test_broker_source_starts_at_the_earliest_offset():
    source = BrokerTopic("broker:9092", "accounts", {"maxOffsetsPerTrigger": "1000"})
    assert source.reader_options() == {
        "kafka.bootstrap.servers": "broker:9092", "subscribe": "accounts", "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "1000",
    }
