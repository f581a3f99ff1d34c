"""Reference SQL (DuckDB dialect) for the monitoring queries in ``metrics``.

Each constant restates one query directly over the raw tables, registered as
views under their table names, so a test can compare the Spark job with an
independent formulation. Times are taken as UTC wall clock.
"""

SERIES = "metric, instance, job_name, task_name, topic, collector"

_CLEAN = """
clean AS (
    SELECT metric, instance, job_name, task_name, topic, collector,
           timezone('UTC', ts) AS ts, value
    FROM (SELECT DISTINCT * FROM metric_samples)
    -- NaN marks a stale sample; tested as neither finite nor infinite, which also
    -- catches NaNs stored with the sign bit set.
    WHERE isfinite(value) OR isinf(value)
)"""

STAGE_THROUGHPUT = f"""
WITH {_CLEAN}
SELECT instance, task_name, metric,
       time_bucket(INTERVAL '1 minute', ts) AS window_start,
       avg(value) AS avg_value, max(value) AS max_value, count(*) AS samples
FROM clean
WHERE metric IN ('task_bytes_in_per_second', 'task_bytes_out_per_second')
GROUP BY ALL
"""

SERIES_SUMMARY = f"""
WITH {_CLEAN}
SELECT {SERIES},
       min(value) AS min_value, max(value) AS max_value, avg(value) AS avg_value,
       arg_max(value, ts) AS last_value, max(ts) AS last_ts, count(*) AS samples
FROM clean
GROUP BY ALL
"""

_DELTAS = f"""
WITH {_CLEAN},
counters AS (
    SELECT *, lag(value) OVER (PARTITION BY {SERIES} ORDER BY ts) AS prev
    FROM clean WHERE suffix(metric, '_total')
),
deltas AS (
    SELECT *, CASE WHEN prev IS NULL THEN NULL WHEN value < prev THEN value ELSE value - prev END AS delta
    FROM counters
)"""

COUNTER_RATE = f"""
{_DELTAS}
SELECT {SERIES}, ts,
       sum(delta) OVER (PARTITION BY {SERIES} ORDER BY epoch_us(ts)
                        RANGE BETWEEN 299999999 PRECEDING AND CURRENT ROW) / 300.0 AS rate
FROM deltas
"""

GC_OVERHEAD = f"""
{_DELTAS},
rates AS (
    SELECT {SERIES}, ts,
           sum(delta) OVER (PARTITION BY {SERIES} ORDER BY epoch_us(ts)
                            RANGE BETWEEN 299999999 PRECEDING AND CURRENT ROW) / 300.0 AS rate,
           concat_ws('|', metric, coalesce(job_name, ''), coalesce(task_name, ''),
                     coalesce(topic, ''), coalesce(collector, '')) AS series_key
    FROM deltas WHERE metric = 'gc_time_ms_total'
),
times AS (SELECT DISTINCT instance, ts FROM rates),
series AS (SELECT DISTINCT instance, series_key FROM rates),
grid AS (SELECT t.instance, t.ts, s.series_key FROM times t JOIN series s USING (instance)),
latest AS (
    SELECT g.instance, g.ts, r.rate
    FROM grid g ASOF LEFT JOIN rates r
      ON g.instance = r.instance AND g.series_key = r.series_key AND g.ts >= r.ts
)
SELECT instance, ts, sum(coalesce(rate, 0)) / 1000.0 AS overhead
FROM latest
GROUP BY ALL
"""

COUNTER_RESETS = f"""
WITH {_CLEAN},
ordered AS (
    SELECT {SERIES}, ts, value,
           lag(ts) OVER w AS prev_ts, lag(value) OVER w AS prev_value
    FROM clean
    WHERE suffix(metric, '_total') OR metric = 'job_uptime_ms'
    WINDOW w AS (PARTITION BY {SERIES} ORDER BY ts)
)
SELECT * FROM ordered WHERE value < prev_value
"""

SCRAPE_GAPS = f"""
WITH times AS (
    SELECT DISTINCT {SERIES}, timezone('UTC', ts) AS ts FROM metric_samples
),
pairs AS (
    SELECT {SERIES}, lag(ts) OVER (PARTITION BY {SERIES} ORDER BY ts) AS gap_start, ts AS gap_end
    FROM times
)
SELECT {SERIES}, gap_start, gap_end,
       (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS gap_seconds
FROM pairs
WHERE gap_start IS NOT NULL AND (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 > 10
"""

_RECORDS = """
records AS (
    SELECT DISTINCT topic, msg_partition, msg_offset, timezone('UTC', ingest_time) AS ingest_time, value
    FROM (SELECT * FROM txn_feed UNION ALL SELECT * FROM account_feed)
)"""

PARTITION_PROFILE = f"""
WITH {_RECORDS},
per_record AS (
    SELECT topic, msg_partition, count(*) AS records,
           coalesce(sum(octet_length(value)), 0) AS bytes,
           min(msg_offset) AS min_offset, max(msg_offset) AS max_offset,
           min(ingest_time) AS first_ingest, max(ingest_time) AS last_ingest
    FROM records GROUP BY ALL
),
per_row AS (
    SELECT topic, msg_partition, count(*) AS stored
    FROM (SELECT topic, msg_partition FROM txn_feed UNION ALL SELECT topic, msg_partition FROM account_feed)
    GROUP BY ALL
)
SELECT topic, msg_partition, records, bytes, min_offset, max_offset,
       max_offset - min_offset + 1 - records AS missing_offsets,
       first_ingest, last_ingest, stored - records AS captured_twice
FROM per_record JOIN per_row USING (topic, msg_partition)
"""

BYTES_CONSUMED_RUNNING = f"""
WITH {_RECORDS},
per_window AS (
    SELECT topic, time_bucket(INTERVAL '1 minute', ingest_time) AS window_start,
           count(*) AS records, coalesce(sum(octet_length(value)), 0) AS bytes
    FROM records GROUP BY ALL
)
SELECT topic, window_start, records, bytes,
       sum(bytes) OVER (PARTITION BY topic ORDER BY window_start
                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_bytes
FROM per_window
"""

REFERENCE_SQL = {
    "stage_throughput": STAGE_THROUGHPUT,
    "series_summary": SERIES_SUMMARY,
    "counter_rate": COUNTER_RATE,
    "gc_overhead": GC_OVERHEAD,
    "counter_resets": COUNTER_RESETS,
    "scrape_gaps": SCRAPE_GAPS,
    "partition_profile": PARTITION_PROFILE,
    "bytes_consumed_running": BYTES_CONSUMED_RUNNING,
}
