"""Split sums and retention limits against plain restatements that compare all rows with each other."""

import random
from collections import defaultdict
from datetime import datetime, timedelta
from decimal import Decimal

import pytest

from helpers import acct, log_frame, log_rows, payload, txn
from ledgerlight.operators.retention import retention_impact
from ledgerlight.operators.splitting import split_amounts
from ledgerlight.operators.versions import decoded_account_rows, decoded_transaction_rows
from ledgerlight.plans import batch

SCHEMA = "account_id string, account_name string, currency string, datetime_occured timestamp, amount decimal(15,2)"
START = datetime(2024, 1, 1)


def restated_cases(rows, threshold, span):
    groups = defaultdict(list)
    for account, name, currency, at, amount in rows:
        if account is not None and amount is not None and 0 < amount <= threshold:
            groups[account, name, currency].append((at, amount))
    cases = []
    for key, group in groups.items():
        open_cases = []
        for end in sorted({at for at, _ in group}):
            window = {n for n, (at, _) in enumerate(group) if end - span < at <= end}
            total = sum(group[n][1] for n in window)
            if total > threshold:
                joined = [case for case in open_cases if case[0] & window]
                open_cases = [case for case in open_cases if not case[0] & window]
                open_cases.append((window.union(*(c[0] for c in joined)), max([total, *(c[1] for c in joined)])))
        for members, peak in open_cases:
            times = [group[n][0] for n in members]
            cases.append((*key, min(times), max(times), len(members), sum(group[n][1] for n in members), peak))
    return sorted(cases, key=str)


def assert_same_cases(got, want):
    assert sorted((tuple(row) for row in got.collect()), key=str) == want


@pytest.mark.parametrize("seed", range(4))
def test_cases_equal_a_comparison_of_all_windows(spark, seed):
    draw = random.Random(seed)
    rows = []
    for _ in range(800):
        account = draw.choice(["busy", "busy", "busy", "x", "X", None])
        at = START + timedelta(seconds=draw.randrange(0, 4000, 5))  # many ties and exact window edges
        amount = draw.choice([None, Decimal(-5), Decimal(0), Decimal("100.01"), Decimal(draw.randrange(1, 40)), Decimal(draw.randrange(40, 101))])
        rows.append((account, None if account == "X" else account, draw.choice(["USD", "EUR", None]), at, amount))
    span = draw.choice([25, 60, 100])
    found = split_amounts(spark.createDataFrame(rows, SCHEMA), 100, span)
    want = restated_cases(rows, 100, timedelta(seconds=span))
    assert want
    assert_same_cases(found, want)


def test_no_transactions_make_no_cases(spark):
    assert split_amounts(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_cases_of_whole_tables(spark, data_dir, tables):
    folder = f"{data_dir}/{tables}"
    rows = [tuple(row) for row in batch.attributed(spark, folder).select("account_id", "account_name", "currency", "datetime_occured", "amount").collect()]
    assert_same_cases(batch.split_amounts(spark, folder), restated_cases(rows, 1000, timedelta(days=1)))


def restated_impact(txns, accts, seconds):
    """From ok records as (key, account, ingest time, place[, name])."""
    held = timedelta(seconds=seconds)
    records = sorted({(t[2], t[3]) for t in txns})
    times = [at for at, _ in records]
    latest, names = {}, defaultdict(set)
    for key, account, at, place in txns:
        latest[key] = max(latest.get(key, (at, place, account)), (at, place, account), key=lambda r: r[:2])
    for account, at, place, name in accts:
        names[account].add((at, place, name))
    matched = unnamed = outdated = 0
    for at, _, account in latest.values():
        known = sorted(names.get(account, ()), key=lambda r: r[:2])
        if account is None or not known:
            continue
        matched += 1
        in_time = [name for arrived, _, name in known if arrived <= at + held]
        unnamed += not in_time
        outdated += bool(in_time) and in_time[-1] != known[-1][2]
    last, peak = 0, 0
    for first, begin in enumerate(times):
        while last < len(times) and times[last] <= begin + held:
            last += 1
        peak = max(peak, last - first)
    return seconds, matched, unnamed, outdated, peak


def assert_same_impact(decoded_txns, decoded_accts, got, seconds):
    txns = [
        (r.transaction_id, r.account_id, r.ingest_time, (r.msg_partition, r.msg_offset))
        for r in decoded_txns.filter("status = 'ok'").select("transaction_id", "account_id", "ingest_time", "msg_partition", "msg_offset").collect()
    ]
    accts = [
        (r.account_id, r.ingest_time, (r.msg_partition, r.msg_offset), r.account_name)
        for r in decoded_accts.filter("status = 'ok'").select("account_id", "ingest_time", "msg_partition", "msg_offset", "account_name").collect()
    ]
    assert [tuple(r) for r in got.orderBy("retention_seconds").collect()] == [restated_impact(txns, accts, s) for s in seconds]


def test_impact_equals_a_comparison_of_all_records(spark):
    draw = random.Random(1)
    txns = [payload(txn(f"t{draw.randrange(150)}", draw.choice(["a", "a", "b", "c", "none", None]))) for _ in range(300)]
    # Made-up accounts: renamed back and forth, a name that goes missing, one that comes late.
    accts = [acct("a", "A"), acct("b", "B"), acct("a", "A2"), acct("b", None), acct("a", "A"), acct("c", "C"), acct("b", "B2")]
    txn_log = log_frame(spark, log_rows("bank_transactions", txns) + log_rows("bank_transactions", txns[:40], partition=1))
    acct_log = log_frame(spark, log_rows("accounts", map(payload, accts), step_ms=45_000))
    decoded = decoded_transaction_rows(txn_log.unionByName(txn_log)), decoded_account_rows(acct_log)
    seconds = [0, 1, 40, 45, 1000]
    assert_same_impact(*decoded, retention_impact(*decoded, seconds), seconds)
    nothing = retention_impact(decoded[0].limit(0), decoded[1].limit(0), [5])
    assert [tuple(r) for r in nothing.collect()] == [(5, 0, 0, 0, 0)]


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_impact_on_whole_tables(spark, data_dir, tables):
    folder = f"{data_dir}/{tables}"
    decoded = batch.decode_transactions(spark, folder), batch.decode_accounts(spark, folder)
    assert_same_impact(*decoded, batch.transaction_retention_impact(spark, folder), [60, 3600, 86400, 7 * 86400])


def test_impact_reads_transactions_decoded_once(spark, small):
    plan = batch.transaction_retention_impact(spark, small)._jdf.queryExecution().optimizedPlan().toString()
    parsed = [line for line in plan.splitlines() if "from_json" in line]
    assert parsed and not [line for line in parsed if "transaction_status" in line]
