"""Plain-Python restatements of the job's rules, used as test oracles on small inputs."""

from __future__ import annotations

import json
import re
from datetime import datetime, timedelta, timezone
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

TIME_RE = re.compile(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?$")
TXN_FIELDS = ["transaction_id", "account_id", "transaction_type", "amount", "currency",
              "transaction_status", "datetime_occured"]
ACCT_FIELDS = ["account_id", "account_name", "email", "account_type", "balance"]


def _text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, str):
        return v
    if isinstance(v, (int, float)):
        return repr(v)
    return json.dumps(v, separators=(",", ":"))


def money(raw):
    """(value, bad) for an amount or balance field."""
    if raw is None:
        return None, False
    if isinstance(raw, bool) or not isinstance(raw, (int, float, str)):
        return None, True
    text = raw.replace(",", "") if isinstance(raw, str) else repr(raw)
    try:
        d = Decimal(text.strip())
    except InvalidOperation:
        return None, True
    if not d.is_finite():
        return None, True
    q = d.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    if abs(q) >= Decimal("1e13"):
        return None, True
    return q, False


def event_time(raw):
    if raw is None:
        return None, False
    if not isinstance(raw, str) or not TIME_RE.match(raw):
        return None, True
    try:
        base = datetime.strptime(raw[:19], "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None, True
    frac = raw[20:23].ljust(3, "0") if len(raw) > 19 else "000"
    return base + timedelta(milliseconds=int(frac)), False


def decode(value, fields, money_field, time_field, key_fields):
    """(status, dict of typed fields) for one payload."""
    out = {f: None for f in fields}
    if value is None or len(value) == 0:
        return "empty", out
    text = value.decode("utf-8", errors="replace")
    try:
        obj = json.loads(text)
    except ValueError:
        return "malformed", out
    if not isinstance(obj, dict):
        return "malformed", out
    bad = False
    for f in fields:
        raw = obj.get(f)
        if f == money_field:
            out[f], b = money(raw)
        elif f == time_field:
            out[f], b = event_time(raw)
        else:
            out[f], b = _text(raw), False
        bad = bad or b
    if bad:
        return "bad_field", out
    if any(out[k] is None for k in key_fields) or (time_field and obj.get(time_field) is None):
        return "missing_key", out
    return "ok", out


def decode_txn(value):
    return decode(value, TXN_FIELDS, "amount", "datetime_occured", ["transaction_id"])


def decode_acct(value):
    return decode(value, ACCT_FIELDS, "balance", None, ["account_id"])


def score(amount, ttype, status, cap=100):
    s = 0
    if amount is not None and amount > 1000:
        s += 30
    if ttype == "Withdrawal":
        s += 20
    if status == "Failed":
        s += 25
    return min(s, cap)


def records(rows):
    """Distinct (partition, offset) records of a log given as dict rows."""
    seen = {}
    for r in rows:
        seen.setdefault((r["msg_partition"], r["msg_offset"]), r)
    return list(seen.values())


def order_key(r):
    return (r["ingest_time"], r["msg_partition"], r["msg_offset"])


def latest(rows, key):
    best = {}
    for r in rows:
        k = r[key]
        if k not in best or order_key(r) > order_key(best[k]):
            best[k] = r
    return best


def attribution(txn_rows, acct_rows, cap=100):
    txns = []
    for r in records(txn_rows):
        st, f = decode_txn(r["value"])
        if st == "ok":
            txns.append({**r, **f})
    accts = []
    for r in records(acct_rows):
        st, f = decode_acct(r["value"])
        if st == "ok":
            accts.append({**r, **f})
    lt = latest(txns, "transaction_id")
    la = latest(accts, "account_id")
    out = {}
    for tid, t in lt.items():
        a = la.get(t["account_id"]) if t["account_id"] is not None else None
        out[tid] = (
            tid, t["account_id"], a["account_name"] if a else None, t["transaction_type"], t["amount"],
            t["currency"], t["transaction_status"], t["datetime_occured"],
            score(t["amount"], t["transaction_type"], t["transaction_status"], cap),
        )
    return out


def utc(ts):
    """A naive UTC datetime for a timestamp read back from Spark or the tables."""
    if ts is None:
        return None
    if ts.tzinfo is not None:
        ts = ts.astimezone(timezone.utc).replace(tzinfo=None)
    return ts
