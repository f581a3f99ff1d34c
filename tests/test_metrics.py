import pytest
from compare import duckdb_tables, same_rows

from ledgerlight.operators.metrics_sql import REFERENCE_SQL
from ledgerlight.plans import batch

TABLES = ["metric_samples", "txn_feed", "account_feed"]


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_monitoring_query_matches_reference_sql(spark, data_dir, name, folder):
    tables = f"{data_dir}/{folder}"
    con = duckdb_tables(tables, TABLES)
    want = con.execute(REFERENCE_SQL[name]).fetchall()
    df = getattr(batch, name)(spark, tables)
    got = df.collect()
    assert len(want) > 0
    assert same_rows(got, want), name


def test_counter_rate_handles_reset(spark):
    from datetime import datetime, timedelta

    from ledgerlight.operators.metrics import counter_rate

    t0 = datetime(2024, 1, 1)
    values = [0.0, 10.0, 20.0, 5.0, 15.0, float("nan"), 25.0]
    rows = [("x_total", "h", None, None, None, None, t0 + timedelta(seconds=5 * i), v) for i, v in enumerate(values)]
    rows.append(rows[1])
    df = spark.createDataFrame(
        rows, "metric string, instance string, job_name string, task_name string, topic string, collector string, ts timestamp, value double"
    )
    got = [r.rate for r in counter_rate(df, 300).orderBy("ts").collect()]
    assert got[0] is None
    # deltas: 10, 10, reset 5, 10, 10 (NaN dropped): running sums over 5 minutes
    assert [round(g * 300, 6) for g in got[1:]] == [10, 20, 25, 35, 45]


def test_dashboard_panels_agree_with_their_sources(spark, data_dir):
    from collections import defaultdict

    from compare import normal

    tables = f"{data_dir}/odd"
    panels = defaultdict(set)
    for r in batch.monitoring_dashboard(spark, tables).collect():
        panels[r.panel].add((r.series, normal(r.window_start), r.value))
    assert set(panels) == {
        "bytes_consumed", "event_time_lag_max_ms", "event_time_lag_avg_ms", "task_throughput", "heap_used_bytes",
        "heap_max_bytes", "gc_overhead", "uptime_ms", "emit_lag_ms",
    }
    consumed = batch.bytes_consumed_running(spark, tables).collect()
    assert panels["bytes_consumed"] == {(r.topic, normal(r.window_start), float(r.running_bytes)) for r in consumed}
    lag = batch.event_time_lag(spark, tables).collect()
    assert panels["event_time_lag_max_ms"] == {("transactions", normal(r.window_start), float(r.max_lag_ms)) for r in lag}
    # Gauges: the largest non-stale sample per host and minute, by brute force. Some
    # stale NaNs are stored with the sign bit set, which DuckDB's isnan misses, so NaN
    # is tested in Python.
    import math

    con = duckdb_tables(tables, ["metric_samples"])
    for panel, metric in (("heap_used_bytes", "jvm_heap_used_bytes"), ("heap_max_bytes", "jvm_heap_max_bytes"),
                          ("uptime_ms", "job_uptime_ms"), ("emit_lag_ms", "emit_event_time_lag_ms")):
        rows = con.execute(
            "SELECT instance, time_bucket(INTERVAL 1 MINUTE, ts), value FROM metric_samples WHERE metric = ?", [metric]
        ).fetchall()
        best = {}
        for instance, minute, value in rows:
            if not math.isnan(value):
                k = (instance, normal(minute))
                best[k] = max(best.get(k, value), value)
        assert panels[panel] == {(*k, v) for k, v in best.items()}, panel
        assert len(best) > 0, panel
