"""Monitoring queries over scraped metric samples and the topic logs.

A series is (metric, instance, job_name, task_name, topic, collector), with NULL
labels equal. Per-series windows are partitioned by the series: one series holds
one scrape every few seconds, so its partition stays small however many hosts or
days the table covers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlight.functions.decode import arrival_order

SERIES = ["metric", "instance", "job_name", "task_name", "topic", "collector"]


def clean_samples(samples: DataFrame, keep_nan: bool = False) -> DataFrame:
    """Identical repeated rows once; NaN (stale) samples dropped unless ``keep_nan``."""
    rows = samples.dropDuplicates()
    return rows if keep_nan else rows.filter(~F.isnan("value"))


def window_start(ts: Column, every: str) -> Column:
    """Start of the epoch-aligned tumbling window of length ``every`` holding ``ts``."""
    return F.window(ts, every).start


def counter_deltas(samples: DataFrame) -> DataFrame:
    """Each counter sample's growth since the previous one; a drop is a reset, so the
    sample's own value is its growth. The first sample has no delta."""
    series_order = Window.partitionBy(*SERIES).orderBy("ts")
    prev = F.lag("value").over(series_order)
    delta = F.when(prev.isNull(), F.lit(None)).when(F.col("value") < prev, F.col("value")).otherwise(
        F.col("value") - prev
    )
    return samples.withColumn("delta", delta)


def counter_rate(samples: DataFrame, over_seconds: int = 300, metrics: list[str] | None = None) -> DataFrame:
    """Per-second growth of each counter over the trailing window (ts - over, ts]."""
    rows = clean_samples(samples).filter(F.col("metric").endswith("_total"))
    if metrics:
        rows = rows.filter(F.col("metric").isin(metrics))
    with_delta = counter_deltas(rows).withColumn("_us", F.unix_micros("ts"))
    trailing = Window.partitionBy(*SERIES).orderBy("_us").rangeBetween(-(over_seconds * 1_000_000 - 1), 0)
    return with_delta.select(*SERIES, "ts", (F.sum("delta").over(trailing) / F.lit(float(over_seconds))).alias("rate"))


def gc_overhead(samples: DataFrame, over_seconds: int = 300, metric: str = "gc_time_ms_total") -> DataFrame:
    """Share of time each host spends collecting garbage, at each of its sample times.

    The host total is the sum over its collectors of each one's latest rate. Rather
    than pairing every collector with every time, each rate row carries the change it
    makes to its collector's contribution, and a running sum of those changes over the
    host's rows, in time order, is the host total at each time.
    """
    rates = counter_rate(samples, over_seconds, [metric]).withColumn("_r", F.coalesce("rate", F.lit(0.0)))
    by_series = Window.partitionBy(*SERIES).orderBy("ts")
    change = F.col("_r") - F.coalesce(F.lag("_r").over(by_series), F.lit(0.0))
    steps = rates.withColumn("_change", change)
    per_time = steps.groupBy("instance", "ts").agg(F.sum("_change").alias("_step")).withColumn(
        "_day", F.to_date("ts")
    )
    # The running sum is split by day so no task holds a host's whole history: each
    # day starts from the sum of all earlier days, taken from a table of one row per
    # host and day.
    per_day = per_time.groupBy("instance", "_day").agg(F.sum("_step").alias("_day_sum"))
    earlier_days = Window.partitionBy("instance").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_day.select(
        "instance", "_day", F.coalesce(F.sum("_day_sum").over(earlier_days), F.lit(0.0)).alias("_before")
    )
    within_day = Window.partitionBy("instance", "_day").orderBy("ts").rowsBetween(Window.unboundedPreceding, 0)
    running = per_time.withColumn("_within", F.sum("_step").over(within_day)).join(offsets, ["instance", "_day"])
    return running.select("instance", "ts", ((F.col("_before") + F.col("_within")) / F.lit(1000.0)).alias("overhead"))


def series_summary(samples: DataFrame, metric: str | None = None, start=None, end=None) -> DataFrame:
    """Min, max, mean and latest value of each series in an optional time span."""
    rows = clean_samples(samples)
    if metric is not None:
        rows = rows.filter(F.col("metric") == metric)
    if start is not None:
        rows = rows.filter(F.col("ts") >= F.lit(start).cast("timestamp"))
    if end is not None:
        rows = rows.filter(F.col("ts") <= F.lit(end).cast("timestamp"))
    return rows.groupBy(*SERIES).agg(
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.avg("value").alias("avg_value"),
        F.max_by("value", "ts").alias("last_value"),
        F.max("ts").alias("last_ts"),
        F.count(F.lit(1)).alias("samples"),
    )


def counter_resets(samples: DataFrame) -> DataFrame:
    """Samples below their predecessor in counters and the uptime gauge: restarts."""
    rows = clean_samples(samples).filter(F.col("metric").endswith("_total") | (F.col("metric") == "job_uptime_ms"))
    w = Window.partitionBy(*SERIES).orderBy("ts")
    with_prev = rows.select(
        *SERIES, "ts", "value", F.lag("ts").over(w).alias("prev_ts"), F.lag("value").over(w).alias("prev_value")
    )
    return with_prev.filter(F.col("value") < F.col("prev_value"))


def scrape_gaps(samples: DataFrame, max_gap_seconds: float = 10.0) -> DataFrame:
    """Consecutive distinct scrape times of a series more than ``max_gap_seconds`` apart."""
    times = samples.select(*SERIES, "ts").distinct()
    w = Window.partitionBy(*SERIES).orderBy("ts")
    pairs = times.select(*SERIES, F.lag("ts").over(w).alias("gap_start"), F.col("ts").alias("gap_end"))
    gap = (F.unix_micros("gap_end") - F.unix_micros("gap_start")) / F.lit(1_000_000.0)
    return pairs.filter(F.col("gap_start").isNotNull()).select(
        *SERIES, "gap_start", "gap_end", gap.alias("gap_seconds")
    ).filter(F.col("gap_seconds") > max_gap_seconds)


def stage_throughput(samples: DataFrame, every: str = "1 minute") -> DataFrame:
    """Bytes in and out per second of each task, averaged per tumbling window."""
    rows = clean_samples(samples).filter(
        F.col("metric").isin("task_bytes_in_per_second", "task_bytes_out_per_second")
    )
    return rows.groupBy("instance", "task_name", "metric", window_start(F.col("ts"), every).alias("window_start")).agg(
        F.avg("value").alias("avg_value"), F.max("value").alias("max_value"), F.count(F.lit(1)).alias("samples")
    )


def bytes_consumed_running(records: DataFrame, every: str = "1 minute") -> DataFrame:
    """Payload bytes per topic and window of broker time, with a running total.

    The running total is a window over the per-minute rows of one topic, a table
    whose size is set by the time span, not by the number of records.
    """
    per_window = records.groupBy("topic", window_start(F.col("ingest_time"), every).alias("window_start")).agg(
        F.count(F.lit(1)).alias("records"),
        F.coalesce(F.sum(F.octet_length("value")), F.lit(0)).cast("long").alias("bytes"),
    )
    running = Window.partitionBy("topic").orderBy("window_start").rowsBetween(Window.unboundedPreceding, 0)
    return per_window.select(
        "topic", "window_start", "records", "bytes", F.sum("bytes").over(running).cast("long").alias("running_bytes")
    )


def event_time_lag(ok_txns: DataFrame, every: str = "1 minute") -> DataFrame:
    """Arrival minus event time, in milliseconds, per window of broker time."""
    lag = (F.unix_millis("ingest_time") - F.unix_millis("datetime_occured")).alias("lag_ms")
    rows = ok_txns.select("ingest_time", "msg_partition", "msg_offset", lag)
    return rows.groupBy(window_start(F.col("ingest_time"), every).alias("window_start")).agg(
        F.count(F.lit(1)).alias("records"),
        F.max("lag_ms").alias("max_lag_ms"),
        F.avg("lag_ms").alias("avg_lag_ms"),
        F.max_by("lag_ms", arrival_order()).alias("last_lag_ms"),
    )


def partition_profile(log: DataFrame, records: DataFrame) -> DataFrame:
    """Records, bytes, offsets and time range per topic partition, and copies captured."""
    per_record = records.groupBy("topic", "msg_partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.coalesce(F.sum(F.octet_length("value")), F.lit(0)).cast("long").alias("bytes"),
        F.min("msg_offset").alias("min_offset"),
        F.max("msg_offset").alias("max_offset"),
        F.min("ingest_time").alias("first_ingest"),
        F.max("ingest_time").alias("last_ingest"),
    )
    per_row = log.groupBy("topic", "msg_partition").agg(F.count(F.lit(1)).alias("_rows"))
    return per_record.join(per_row, ["topic", "msg_partition"]).select(
        "topic",
        "msg_partition",
        "records",
        "bytes",
        "min_offset",
        "max_offset",
        (F.col("max_offset") - F.col("min_offset") + 1 - F.col("records")).alias("missing_offsets"),
        "first_ingest",
        "last_ingest",
        (F.col("_rows") - F.col("records")).alias("captured_twice"),
    )
