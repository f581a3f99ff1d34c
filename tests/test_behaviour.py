"""Behaviour features against a plain restatement that looks at all transactions of an account."""

from collections import defaultdict
from datetime import datetime, timedelta
from decimal import Decimal

import pytest
from ledgerlight.plans import batch

SCHEMA = "transaction_id string, account_id string, datetime_occured timestamp, amount decimal(15,2), currency string"


def restated(rows, short=3600, long=86400):
    peers = defaultdict(list)
    for row in rows:
        peers[row[1]].append(row)
    result = {}
    for name, account, t, _, currency in rows:
        if account is None:
            result[name] = (None,) * 5
            continue
        age = [((t - p[2]).total_seconds(), p) for p in peers[account]]
        paid = [(a, p[3]) for a, p in age if p[3] is not None and p[4] == currency]
        before = [amount for a, amount in paid if a > 0]
        result[name] = (
            sum(0 <= a < short for a, _ in age),
            sum(0 <= a < long for a, _ in age),
            sum((amount for a, amount in paid if 0 <= a < long), Decimal(0)),
            float(sum(before)) / len(before) if before else None,
            min((a for a, _ in age if a > 0), default=None),
        )
    return result


def assert_same(got, want):
    rows = {r.transaction_id: tuple(r)[3:] for r in got.collect()}
    assert rows.keys() == want.keys()
    for name, features in want.items():
        assert rows[name][:3] == features[:3], name
        for got_value, value in zip(rows[name][3:], features[3:]):
            assert got_value == (None if value is None else pytest.approx(value, rel=1e-12)), name


# Made-up transactions: one instant shared by two, exact window edges, a NULL amount and NULL currencies.
T = datetime(2024, 1, 2, 12)
ROWS = [
    ("a", "x", T, Decimal("10.00"), "USD"),
    ("b", "x", T, Decimal("5.50"), "USD"),
    ("c", "x", T + timedelta(hours=1), Decimal("1.00"), "EUR"),
    ("d", "x", T + timedelta(hours=1, milliseconds=-1), None, "USD"),
    ("e", "x", T + timedelta(days=1), Decimal("-2.00"), "USD"),
    ("f", "x", T + timedelta(days=9), Decimal("3.00"), None),
    ("g", "x", T + timedelta(days=9, seconds=1), Decimal("4.00"), None),
    ("h", "X", T, Decimal("7.00"), "="),
    ("i", None, T, Decimal("7.00"), "USD"),
    ("j", "x", datetime(1969, 12, 31, 23, 59, 59), Decimal("100.00"), "USD"),
]


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_whole_tables(spark, data_dir, tables):
    latest = batch.latest_transaction_versions(spark, f"{data_dir}/{tables}")
    rows = [tuple(r) for r in latest.select("transaction_id", "account_id", "datetime_occured", "amount", "currency").collect()]
    assert_same(batch.account_behaviour_features(spark, f"{data_dir}/{tables}"), restated(rows))
