import re
from collections import defaultdict

import duckdb
import pytest
from logs import decoded, ok

import brute
from ledgerlight.plans import batch

UUID = re.compile(r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}$")


@pytest.fixture(scope="module")
def odd(data_dir):
    tables = f"{data_dir}/odd"
    return {"tables": tables, "txns": decoded(tables, "txn_feed"), "accts": decoded(tables, "account_feed")}


def _order(r):
    return (r["ingest_time"], r["msg_partition"], r["msg_offset"])


def test_version_counts(spark, odd):
    groups = defaultdict(list)
    for r in ok(odd["txns"]):
        groups[r["transaction_id"]].append(r)
    got = {r.transaction_id: r for r in batch.latest_transaction_versions(spark, odd["tables"]).collect()}
    assert got.keys() == groups.keys()
    for tid, rows in groups.items():
        last = max(rows, key=_order)
        g = got[tid]
        assert (g.versions, brute.utc(g.first_ingest), brute.utc(g.last_ingest)) == (
            len(rows), min(r["ingest_time"] for r in rows), max(r["ingest_time"] for r in rows))
        assert (g.account_id, g.amount, g.transaction_status) == (last["account_id"], last["amount"], last["transaction_status"])
    groups = defaultdict(list)
    for r in ok(odd["accts"]):
        groups[r["account_id"]].append(r)
    got = {r.account_id: r for r in batch.latest_account_versions(spark, odd["tables"]).collect()}
    assert got.keys() == groups.keys()
    for aid, rows in groups.items():
        last = max(rows, key=_order)
        g = got[aid]
        assert (g.versions, brute.utc(g.first_seen), g.account_name, g.balance) == (
            len(rows), min(r["ingest_time"] for r in rows), last["account_name"], last["balance"])


def test_event_time_lag(spark, odd):
    per = defaultdict(list)
    for r in ok(odd["txns"]):
        minute = r["ingest_time"].replace(second=0, microsecond=0)
        lag = round((r["ingest_time"] - r["datetime_occured"]).total_seconds() * 1000)
        per[minute].append((_order(r), lag))
    got = {brute.utc(r.window_start): r for r in batch.event_time_lag(spark, odd["tables"]).collect()}
    assert got.keys() == per.keys()
    for minute, rows in per.items():
        g = got[minute]
        lags = [lag for _, lag in rows]
        assert (g.records, g.max_lag_ms, g.last_lag_ms) == (len(rows), max(lags), max(rows)[1])
        assert abs(g.avg_lag_ms - sum(lags) / len(lags)) < 1e-6


def test_domains_and_reconcile(spark, odd):
    want = set()
    for rows, kind in ((ok(odd["txns"]), "t"), (ok(odd["accts"]), "a")):
        for r in rows:
            cols = ["transaction_id", "account_id"] if kind == "t" else ["account_id"]
            for c in cols:
                if r[c] is not None and not UUID.match(r[c]):
                    want.add((r["topic"], r["msg_partition"], r["msg_offset"], c, "uuid"))
            limits = ({"transaction_type": 50, "transaction_status": 50, "currency": 10} if kind == "t"
                      else {"account_name": 255, "email": 255, "account_type": 255})
            for c, n in limits.items():
                if r[c] is not None and len(r[c]) > n:
                    want.add((r["topic"], r["msg_partition"], r["msg_offset"], c, "length"))
    got = {tuple(r) for r in batch.check_domains(spark, odd["tables"]).collect()}
    assert got == want

    latest = brute.latest(ok(odd["accts"]), "account_id")
    stored = {r[0]: r[1:] for r in duckdb.connect().execute(
        f"select account_id, account_name, email, account_type, balance from '{odd['tables']}/account_rows.parquet'").fetchall()}
    want = {}
    for aid in set(latest) | set(stored):
        if aid in latest and aid in stored:
            t = latest[aid]
            names = ["account_name", "email", "account_type", "balance"]
            differs = [n for n, v in zip(names, stored[aid]) if t[n] != v]
            if differs:
                want[aid] = (True, True, differs)
        else:
            want[aid] = (aid in latest, aid in stored, [])
    got = {r.account_id: (r.in_topic, r.in_table, list(r.differs))
           for r in batch.reconcile_accounts_topic_table(spark, odd["tables"]).collect()}
    assert got == want


def test_enrich_left_join_pairs(spark, odd):
    accts = defaultdict(list)
    for r in ok(odd["accts"]):
        accts[r["account_id"]].append(r)
    want = []
    for t in ok(odd["txns"]):
        matches = accts.get(t["account_id"], []) if t["account_id"] is not None else []
        if not matches:
            want.append((t["msg_partition"], t["msg_offset"], t["transaction_id"], t["account_id"], None, None, None))
        for a in matches:
            want.append((t["msg_partition"], t["msg_offset"], t["transaction_id"], t["account_id"],
                         a["msg_partition"], a["msg_offset"], a["account_name"]))
    got = [tuple(r) for r in batch.enrich_left_join(spark, odd["tables"]).collect()]
    def key(x):
        return tuple((v is None, v) for v in x)

    assert sorted(got, key=key) == sorted(want, key=key)


def test_integrity_summary_counts_every_check(spark, odd):
    summary = {(r.topic, r.check, r.detail): r.violations for r in batch.integrity_summary(spark, odd["tables"]).collect()}
    decode = defaultdict(int)
    for r in odd["txns"] + odd["accts"]:
        if r["status"] != "ok":
            decode[(r["topic"], "decode", r["status"])] += 1
    for k, v in decode.items():
        assert summary[k] == v
    required = defaultdict(int)
    for r in batch.check_required_fields(spark, odd["tables"]).collect():
        required[(r.topic, "required", r.column_name)] += 1
    dups = defaultdict(int)
    for r in batch.check_duplicate_keys(spark, odd["tables"]).collect():
        dups[(r.topic, "duplicate", "changed" if r.distinct_payloads > 1 else "resend")] += 1
    domains = defaultdict(int)
    for r in batch.check_domains(spark, odd["tables"]).collect():
        domains[(r.topic, "domain", f"{r.column_name}:{r.rule}")] += 1
    orphans = batch.check_orphan_accounts(spark, odd["tables"]).collect()
    expected = {**decode, **required, **dups, **domains}
    expected[("bank_transactions", "orphan", "topic")] = sum(not o.in_topic for o in orphans)
    expected[("bank_transactions", "orphan", "table")] = sum(not o.in_table for o in orphans)
    assert summary == {k: v for k, v in expected.items() if v > 0}


def test_integrity_report_is_stored_beside_the_loaded_tables(spark, odd, tmp_path):
    paths = batch.load_base_tables(spark, odd["tables"], str(tmp_path))
    folders = {p.rsplit("/", 1)[0] for p in paths.values()}
    assert len(folders) == 1 and set(paths) >= {"accounts", "transactions", "integrity_summary"}
    stored = spark.read.parquet(paths["integrity_summary"]).collect()
    fresh = batch.integrity_report(spark, odd["tables"]).collect()
    assert sorted(map(tuple, stored)) == sorted(map(tuple, fresh)) and len(fresh) > 0


def test_a_load_with_its_report_decodes_each_log_once(spark, odd, monkeypatch):
    read = []
    report = batch._integrity_report
    monkeypatch.setattr(batch, "_integrity_report", lambda inp: read.extend(report(inp).inputFiles()) or report(inp))
    batch.load_base_tables(spark, odd["tables"])
    assert read and not [path for path in read if "_feed.parquet" in path]
