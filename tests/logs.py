"""Plain-Python views of the captured logs, built with DuckDB reads and the brute rules."""

from __future__ import annotations

import duckdb

import brute


def load(path):
    con = duckdb.connect()
    cur = con.execute(f"select topic, msg_partition, msg_offset, ingest_time, value from '{path}'")
    cols = [d[0] for d in cur.description]
    rows = [dict(zip(cols, r)) for r in cur.fetchall()]
    for r in rows:
        r["ingest_time"] = brute.utc(r["ingest_time"])
    return rows


def decoded(tables, name):
    rule = brute.decode_txn if name == "txn_feed" else brute.decode_acct
    out = []
    for r in brute.records(load(f"{tables}/{name}.parquet")):
        status, fields = rule(r["value"])
        out.append({**r, **fields, "status": status})
    return out


def ok(rows):
    return [r for r in rows if r["status"] == "ok"]


def key(r):
    return (r["ingest_time"], r["topic"], r["msg_partition"], r["msg_offset"])
