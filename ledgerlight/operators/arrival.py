"""Arrival-order analyses: lateness against the event time seen so far, and redelivery.

Lateness needs, for every record, the greatest event time among all records that
reached the broker before it: an exclusive running maximum over the whole log. It
is computed as a parallel prefix scan. The log is range-partitioned on the arrival
order (Spark samples the keys, so partitions come out even however bursty the
traffic is); each task scans its own sorted slice; the per-slice maxima, one row
per slice, are prefixed with a small window and broadcast back.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlight import session
from ledgerlight.sources.topics import distinct_records

ORDER = ["ingest_time", "msg_partition", "msg_offset"]
NO_VALUE = np.iinfo(np.int64).min


def exclusive_running_max(df: DataFrame, order: list[str], value: str, slices: int) -> DataFrame:
    """``df`` with ``max_before``: the greatest ``value`` (a timestamp) over all rows
    strictly earlier in ``order``, NULL for the first row. ``order`` must be unique."""
    def slice_running_max(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Running maximum of ``_v`` over earlier rows of this slice (exclusive)."""
        best = NO_VALUE
        for batch in batches:
            filled = batch["_v"].astype("Int64").fillna(NO_VALUE).to_numpy(dtype=np.int64)
            inclusive = np.maximum.accumulate(np.concatenate(([best], filled)))
            before = inclusive[:-1]
            best = int(inclusive[-1])
            out = batch.copy()
            out["_before"] = pd.array(np.where(before == NO_VALUE, None, before), dtype="Int64")
            yield out

    # Timestamps pass through pandas as microseconds: its own type ends in 1677 and 2262.
    stamps = [f.name for f in df.schema.fields if isinstance(f.dataType, T.TimestampType)]
    keyed = df.withColumn("_v", F.unix_micros(value)).withColumns({c: F.unix_micros(c) for c in stamps})
    ordered = (
        keyed.repartitionByRange(slices, *order)
        .sortWithinPartitions(*order)
        .withColumn("_slice", F.spark_partition_id())
    )
    schema = T.StructType(ordered.schema.fields + [T.StructField("_before", T.LongType())])
    # Stored once, so the slice maxima and the rows come from one scan of the same slices.
    session.shared_dir(df.sparkSession)
    scanned = ordered.mapInPandas(slice_running_max, schema).checkpoint()
    maxima = scanned.groupBy("_slice").agg(F.max("_v").alias("_slice_max"))
    earlier = Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    prefix = maxima.select("_slice", F.max("_slice_max").over(earlier).alias("_prefix"))
    # One row per range slice: the broadcast side is bounded by ``slices``.
    joined = scanned.join(F.broadcast(prefix), "_slice", "left")
    best = F.greatest(F.col("_before"), F.col("_prefix"))
    return joined.withColumn("max_before", F.timestamp_micros(best)).withColumns(
        {c: F.timestamp_micros(c) for c in stamps}
    ).drop("_v", "_before", "_prefix", "_slice")


def late_records(ok_txns: DataFrame, delay_seconds: int = 15, slices: int = 8) -> DataFrame:
    """Records whose event time is at least ``delay_seconds`` behind the greatest event
    time of all earlier records."""
    rows = ok_txns.select(*ORDER, "transaction_id", "datetime_occured")
    scanned = exclusive_running_max(rows, ORDER, "datetime_occured", slices)
    behind = (F.unix_micros("max_before") - F.unix_micros("datetime_occured")) / F.lit(1_000_000.0)
    return scanned.select(
        "msg_partition",
        "msg_offset",
        "transaction_id",
        "datetime_occured",
        F.col("max_before").alias("max_earlier"),
        behind.alias("behind_seconds"),
    ).filter(F.col("behind_seconds") >= delay_seconds)


def watermark_summary(ok_txns: DataFrame, delay_seconds: int = 15) -> DataFrame:
    """The drained watermark (greatest event time minus the delay) and how many records
    lie behind it. A scalar subquery supplies the maximum to the count."""
    max_time = ok_txns.select(F.max("datetime_occured")).scalar()
    mark = max_time - F.expr(f"INTERVAL {int(delay_seconds)} SECONDS")
    return ok_txns.agg(
        F.max("datetime_occured").alias("max_event_time"),
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("datetime_occured") < mark, 1)).alias("behind"),
    ).select(
        "max_event_time",
        (F.col("max_event_time") - F.expr(f"INTERVAL {int(delay_seconds)} SECONDS")).alias("watermark"),
        "records",
        "behind",
    )


def redelivery(log: DataFrame, decoded: DataFrame, key: str, topic: str) -> DataFrame:
    """How much of one topic is redelivered: copies, identical payloads, changed resends.

    Each figure is one aggregation; the single-row figures are combined as scalar
    subqueries. Record and payload counts need only the raw bytes, so they read the
    log with copies removed rather than the decoded records: decoding is the costly
    step, and the optimizer cannot drop it from a count on its own.
    """
    distinct = distinct_records(log)
    rows = log.select(F.count(F.lit(1))).scalar()
    records = distinct.select(F.count(F.lit(1))).scalar()
    same = (
        distinct.filter(F.col("value").isNotNull() & (F.octet_length("value") > 0))
        .groupBy("value")
        .agg(F.count(F.lit(1)).alias("_n"))
        .select(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("long"))
        .scalar()
    )
    ok = decoded.filter(F.col("status") == "ok")
    by_key = Window.partitionBy(key).orderBy(*ORDER)
    by_payload = Window.partitionBy(key, "value").orderBy(*ORDER)
    ranked = ok.select(
        (F.row_number().over(by_key) - 1).alias("_earlier"),
        (F.row_number().over(by_payload) - 1).alias("_earlier_same"),
    )
    changed = ranked.agg(F.count(F.when(F.col("_earlier") > F.col("_earlier_same"), 1)).alias("changed_resends"))
    return changed.select(
        F.lit(topic).alias("topic"),
        rows.alias("rows"),
        records.alias("records"),
        (rows - records).alias("captured_twice"),
        same.alias("same_payload"),
        "changed_resends",
    )
