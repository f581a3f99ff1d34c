"""What the continuous join would hold, and which names it would miss, if it forgot transactions.

The join keeps every transaction record, since an account may arrive at any later time. Before a
limit is set on that state, this report says what each limit would save and cost.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlight.operators.changes import name_changes
from ledgerlight.operators.joins import BUCKET, salted_sides
from ledgerlight.operators.versions import latest_by_key, ok_records
from ledgerlight.sources.topics import RECORD_KEY

MINUTE, HOUR, DAY = 60, 3600, 86400
SLICE_MICROS = MINUTE * 1_000_000


def _known_names(decoded_accts: DataFrame) -> DataFrame:
    """Per account, from when on which name was known and whether it is another than the last one.

    The first row of an account has no time: it stands for the time before its first record.
    """
    changes = name_changes(ok_records(decoded_accts).filter(F.col("account_id").isNotNull()))
    last = F.max_by(F.struct("name"), "name_from").over(Window.partitionBy("account_id"))["name"]
    outdated = ~F.col("name").eqNullSafe(last)
    named = changes.select(
        "account_id",
        "name_from",
        F.unix_micros("name_from.ingest_time").alias("at"),
        F.struct(F.lit(True).alias("named"), outdated.alias("outdated")).alias("known"),
    )
    unknown = F.struct(F.lit(False).alias("named"), F.lit(False).alias("outdated"))
    before = changes.select("account_id").distinct().withColumn("known", unknown)
    return named.unionByName(before, allowMissingColumns=True)


def _missed_names(decoded_txns: DataFrame, decoded_accts: DataFrame, each: Column) -> DataFrame:
    """Per retention, how many transactions have an account, get no name in time, or get an old one."""
    latest = latest_by_key(ok_records(decoded_txns), "transaction_id", ["account_id", "ingest_time"])
    deadlines = latest.filter(F.col("account_id").isNotNull()).withColumn("retention_seconds", each).select(
        "transaction_id", "account_id", "retention_seconds",
        (F.unix_micros("ingest_time") + F.col("retention_seconds") * 1_000_000).alias("at"),
    )
    buckets = int(decoded_txns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    deadlines, names = salted_sides(deadlines, _known_names(decoded_accts), "account_id", "transaction_id", buckets)
    in_time = Window.partitionBy("account_id", BUCKET).orderBy("at", F.col("transaction_id").isNotNull(), "name_from")
    so_far = in_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    seen = deadlines.unionByName(names, allowMissingColumns=True).withColumn("known", F.last("known", ignorenulls=True).over(so_far))
    return seen.filter("transaction_id IS NOT NULL AND known IS NOT NULL").groupBy("retention_seconds").agg(
        F.count(F.lit(1)).alias("matched"),
        F.count_if(~F.col("known.named")).alias("unnamed"),
        F.count_if(F.col("known.outdated")).alias("outdated"),
    )


def _running(moments: DataFrame) -> DataFrame:
    """``moments`` with ``total``, the sum of ``n`` over all up to each one; at one instant, those without ``n`` come first.

    Time is cut into slices, each summed by itself; one row per slice carries the totals on.
    """
    sliced = moments.withColumn("slice", F.floor(F.col("at") / SLICE_MICROS))
    earlier = Window.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = sliced.groupBy("slice").agg(F.sum("n").alias("n")).select("slice", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("carried"))
    here = Window.partitionBy("slice").orderBy("at", F.col("n") > 0).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return sliced.withColumn("here", F.sum("n").over(here)).join(carried, "slice").select(
        *moments.columns, (F.col("here") + F.col("carried")).alias("total")
    )


def _peaks(decoded_txns: DataFrame, each: Column) -> DataFrame:
    """Per retention, the most transaction records that arrived within one span of that length."""
    records = ok_records(decoded_txns).select(F.unix_micros("ingest_time").alias("at"), *RECORD_KEY).distinct()
    arrivals = _running(records.groupBy("at").agg(F.count(F.lit(1)).alias("n")))
    nothing = F.lit(None).cast("long")
    starts = arrivals.withColumn("retention_seconds", each).select(
        (F.col("at") - F.col("retention_seconds") * 1_000_000).alias("at"), F.lit(0).cast("long").alias("n"),
        "retention_seconds", F.col("total").alias("by_end"),
    )
    moments = arrivals.select("at", "n", nothing.alias("retention_seconds"), nothing.alias("by_end")).unionByName(starts)
    held = _running(moments).filter("retention_seconds IS NOT NULL")
    return held.groupBy("retention_seconds").agg(F.max(F.col("by_end") - F.col("total")).alias("peak_records"))


def retention_impact(decoded_txns: DataFrame, decoded_accts: DataFrame, retentions: Sequence[int] = (MINUTE, HOUR, DAY, 7 * DAY)) -> DataFrame:
    """One row per retention in seconds: the state it would leave and the names it would miss.

    ``matched`` transactions have an account record at any time. Of these, ``unnamed`` ones had none by
    the end of the retention and ``outdated`` ones only one with a name that has changed since.
    ``peak_records`` is the greatest number of transaction records held at once.
    """
    spark = decoded_txns.sparkSession
    asked = spark.createDataFrame([(int(seconds),) for seconds in sorted(set(retentions))], "retention_seconds long")
    columns = ["matched", "unnamed", "outdated", "peak_records"]
    each = F.explode(F.lit([int(seconds) for seconds in sorted(set(retentions))]).cast("array<long>"))
    missed, peaks = _missed_names(decoded_txns, decoded_accts, each), _peaks(decoded_txns, each)
    return asked.join(missed, "retention_seconds", "left").join(peaks, "retention_seconds", "left").select(
        "retention_seconds", *[F.coalesce(c, F.lit(0)).alias(c) for c in columns]
    )
