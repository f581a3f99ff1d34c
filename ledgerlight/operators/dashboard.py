"""The monitoring view: every panel of the job's dashboard on one time axis.

Panels: bytes consumed per topic (running), event-time lag, task throughput in and
out, heap used and maximum, garbage-collection overhead and uptime. Each panel is a
grouped aggregation per window; the union is a narrow table of
(panel, series, window_start, value) rows, one per panel series and window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlight.operators import metrics


def _panel(df: DataFrame, panel: str, series: F.Column, value: F.Column) -> DataFrame:
    return df.select(
        F.lit(panel).alias("panel"),
        series.cast("string").alias("series"),
        F.col("window_start"),
        value.cast("double").alias("value"),
    )


def _gauge(samples: DataFrame, metric: str, every: str, how) -> DataFrame:
    rows = metrics.clean_samples(samples).filter(F.col("metric") == metric)
    return rows.groupBy("instance", metrics.window_start(F.col("ts"), every).alias("window_start")).agg(
        how("value").alias("value")
    )


def panels(samples: DataFrame, records: DataFrame, ok_txns: DataFrame, every: str = "1 minute") -> DataFrame:
    consumed = metrics.bytes_consumed_running(records, every)
    lag = metrics.event_time_lag(ok_txns, every)
    throughput = metrics.stage_throughput(samples, every)
    gc = metrics.gc_overhead(samples).groupBy(
        "instance", metrics.window_start(F.col("ts"), every).alias("window_start")
    ).agg(F.avg("overhead").alias("value"))
    parts = [
        _panel(consumed, "bytes_consumed", F.col("topic"), F.col("running_bytes")),
        _panel(lag, "event_time_lag_max_ms", F.lit("transactions"), F.col("max_lag_ms")),
        _panel(lag, "event_time_lag_avg_ms", F.lit("transactions"), F.col("avg_lag_ms")),
        _panel(throughput, "task_throughput",
               F.concat_ws("/", "metric", "instance", F.coalesce("task_name", F.lit(""))), F.col("avg_value")),
        _panel(_gauge(samples, "jvm_heap_used_bytes", every, F.max), "heap_used_bytes", F.col("instance"), F.col("value")),
        _panel(_gauge(samples, "jvm_heap_max_bytes", every, F.max), "heap_max_bytes", F.col("instance"), F.col("value")),
        _panel(gc, "gc_overhead", F.col("instance"), F.col("value")),
        _panel(_gauge(samples, "job_uptime_ms", every, F.max), "uptime_ms", F.col("instance"), F.col("value")),
        _panel(_gauge(samples, "emit_event_time_lag_ms", every, F.max), "emit_lag_ms", F.col("instance"), F.col("value")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
