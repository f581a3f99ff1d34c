"""Comparing result rows from Spark and DuckDB."""

from __future__ import annotations

import math
from datetime import datetime
from decimal import Decimal

import brute


def normal(value):
    if isinstance(value, datetime):
        return brute.utc(value)
    if isinstance(value, Decimal):
        return float(value)
    if isinstance(value, float) and math.isnan(value):
        return "NaN"
    return value


def rows_of(records) -> list[tuple]:
    return sorted((tuple(normal(v) for v in r) for r in records), key=lambda t: tuple((v is None, str(v)) for v in t))


def same_rows(left, right, rel=1e-9, abs_tol=1e-9) -> bool:
    a, b = rows_of(left), rows_of(right)
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, (float, int)) and v is not None:
                if not math.isclose(u, float(v), rel_tol=rel, abs_tol=abs_tol):
                    return False
            elif isinstance(v, float) and isinstance(u, int):
                if not math.isclose(float(u), v, rel_tol=rel, abs_tol=abs_tol):
                    return False
            elif u != v:
                return False
    return True


def duckdb_tables(tables_dir: str, names):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in names:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con
