"""Building small logs for tests."""

from __future__ import annotations

import json
from datetime import datetime, timedelta

from ledgerlight.sources.topics import MESSAGE_SCHEMA

BASE = datetime(2024, 1, 1, 10, 0, 0)


def payload(obj) -> bytes:
    return json.dumps(obj).encode("utf-8")


def log_rows(topic: str, payloads, start: datetime = BASE, partition: int = 0, step_ms: int = 1000, first_offset: int = 0):
    rows = []
    for i, value in enumerate(payloads):
        rows.append((topic, partition, first_offset + i, start + timedelta(milliseconds=step_ms * i), value))
    return rows


def log_frame(spark, rows):
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def txn(tid, account, ttype="Deposit", amount=10.0, status="Completed", when="2024-01-01 10:00:00", currency="USD"):
    return {
        "transaction_id": tid,
        "account_id": account,
        "transaction_type": ttype,
        "amount": amount,
        "currency": currency,
        "transaction_status": status,
        "datetime_occured": when,
    }


def acct(aid, name, email="a@example.com", atype="Personal", balance=100.0):
    return {"account_id": aid, "account_name": name, "email": email, "account_type": atype, "balance": balance}
