import brute
import duckdb
from arrival_script import FINAL_SCORES, NAMES_AFTER, batch_rows
from helpers import log_frame

from ledgerlight.operators.attribution import attribution, conform_to_sink
from ledgerlight.operators.versions import decoded_accounts, decoded_transactions
from ledgerlight.plans import batch


def _all_rows(upto):
    t, a = [], []
    for b in range(upto):
        bt, ba = batch_rows(b)
        t += bt
        a += ba
    return t, a


def test_arrival_script_in_batch_after_each_step(spark):
    for step in range(3):
        t, a = _all_rows(step + 1)
        got = attribution(decoded_transactions(log_frame(spark, t)), decoded_accounts(log_frame(spark, a))).collect()
        assert {r.transaction_id: r.account_name for r in got} == NAMES_AFTER[step]
    assert {r.transaction_id: r.risk_score for r in got} == FINAL_SCORES


def _load(path):
    con = duckdb.connect()
    cur = con.execute(f"select topic, msg_partition, msg_offset, ingest_time, value from '{path}'")
    cols = [d[0] for d in cur.description]
    rows = [dict(zip(cols, r)) for r in cur.fetchall()]
    for r in rows:
        r["ingest_time"] = brute.utc(r["ingest_time"])
    return rows


def _normal(row):
    return tuple(brute.utc(v) if hasattr(v, "tzinfo") and not isinstance(v, str) else v for v in row)


def test_batch_job_matches_brute_force(spark, data_dir):
    for folder in ("sf0.001", "odd"):
        tables = f"{data_dir}/{folder}"
        want = brute.attribution(_load(f"{tables}/txn_feed.parquet"), _load(f"{tables}/account_feed.parquet"))
        got = {r.transaction_id: _normal(r) for r in batch.attribution_batch(spark, tables).collect()}
        assert got == want


def test_enrich_left_join_counts_pairs(spark, data_dir):
    tables = f"{data_dir}/odd"
    got = batch.enrich_left_join(spark, tables)
    txns = _load(f"{tables}/txn_feed.parquet")
    accts = _load(f"{tables}/account_feed.parquet")
    ok_t = [brute.decode_txn(r["value"]) for r in brute.records(txns)]
    ok_a = [brute.decode_acct(r["value"]) for r in brute.records(accts)]
    per_account = {}
    for status, f in ok_a:
        if status == "ok":
            per_account[f["account_id"]] = per_account.get(f["account_id"], 0) + 1
    want = sum(max(1, per_account.get(f["account_id"], 0)) if f["account_id"] is not None else 1
               for status, f in ok_t if status == "ok")
    assert got.count() == want


def test_conform_to_sink_types(spark):
    t, a = _all_rows(3)
    rows = attribution(decoded_transactions(log_frame(spark, t)), decoded_accounts(log_frame(spark, a)))
    out = conform_to_sink(rows)
    assert out.schema["risk_score"].dataType.simpleString() == "decimal(5,2)"
    assert {r.transaction_id: int(r.risk_score) for r in out.collect()} == FINAL_SCORES
