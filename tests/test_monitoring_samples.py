"""Monitoring queries on a few made-up samples, with the expected rows written out."""

from datetime import datetime, timedelta

import pytest
from helpers import BASE, log_frame, log_rows

from ledgerlight.operators import metrics
from ledgerlight.sources.topics import distinct_records

SCHEMA = (
    "metric string, instance string, job_name string, task_name string, topic string, collector string, "
    "ts timestamp, value double"
)
T0 = datetime(2024, 1, 1)


def at(seconds):
    return T0 + timedelta(seconds=seconds)


@pytest.fixture(scope="module")
def samples(spark):
    """A gauge and a counter, each with a stale sample; one sample of the gauge is repeated."""
    gauge = [(0, 10.0), (5, 30.0), (5, 30.0), (10, float("nan")), (60, 50.0)]
    counter = [(0, 5.0), (5, float("nan")), (10, 3.0), (15, 4.0)]
    rows = [("task_bytes_in_per_second", "h", "j", "map", None, None, at(s), v) for s, v in gauge]
    rows += [("records_total", "h", "j", None, None, None, at(s), v) for s, v in counter]
    return spark.createDataFrame(rows, SCHEMA)


def test_stage_throughput(samples):
    rows = metrics.stage_throughput(samples).orderBy("window_start").collect()
    assert [(r.task_name, r.window_start, r.avg_value, r.max_value, r.samples) for r in rows] == [
        ("map", at(0), 20.0, 30.0, 2), ("map", at(60), 50.0, 50.0, 1),
    ]


def test_series_summary(samples):
    rows = metrics.series_summary(samples).orderBy("metric").collect()
    assert [(r.metric, r.min_value, r.max_value, r.avg_value, r.last_value, r.last_ts, r.samples) for r in rows] == [
        ("records_total", 3.0, 5.0, 4.0, 4.0, at(15), 3),
        ("task_bytes_in_per_second", 10.0, 50.0, 30.0, 50.0, at(60), 3),
    ]


def test_counter_resets(samples):
    rows = metrics.counter_resets(samples).collect()
    assert [(r.metric, r.ts, r.value, r.prev_ts, r.prev_value) for r in rows] == [("records_total", at(10), 3.0, at(0), 5.0)]


def test_scrape_gaps_count_stale_samples_as_scraped(samples):
    rows = metrics.scrape_gaps(samples).collect()
    assert [(r.metric, r.gap_start, r.gap_end, r.gap_seconds) for r in rows] == [
        ("task_bytes_in_per_second", at(10), at(60), 50.0)
    ]


def test_partition_profile(spark):
    first = log_rows("accounts", [b"12345", None])
    later = log_rows("accounts", [b"1"], first_offset=3)
    log = log_frame(spark, [*first, *later, first[0]])
    row = metrics.partition_profile(log, distinct_records(log)).first()
    assert row.asDict() == {
        "topic": "accounts", "msg_partition": 0, "records": 3, "bytes": 6, "min_offset": 0, "max_offset": 3,
        "missing_offsets": 1, "first_ingest": BASE, "last_ingest": BASE + timedelta(seconds=1), "captured_twice": 1,
    }
