"""Accounts that stay under the amount rule by splitting a sum into many small transactions.

A trailing window of small transactions *counts* when it sums to more than the threshold.
Counting windows that share a transaction make up one case, so a case is an unbroken stretch
of time and begins at a transaction that no counting window joins to the one before it.

A busy account can hold a large share of all transactions. Its time is therefore cut into slices
as long as the window: whatever a transaction has to know lies in its own slice or in the one next
to it, and each slice is a window partition of its own. Cases that cross slices are put together
from one partial row per slice and case.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

GROUP = ["account_id", "currency"]
TOTAL = "decimal(25,2)"


def _with_neighbours(rows: DataFrame, step: int) -> DataFrame:
    """Each row in its own slice (``own``) and as context in the slice ``step`` further."""
    places = F.array(
        F.struct(F.col("home").alias("slice"), F.lit(True).alias("own")),
        F.struct((F.col("home") + step).alias("slice"), F.lit(False).alias("own")),
    )
    return rows.select("*", F.inline(places))


def _parts(small: DataFrame, threshold: Decimal, span: int) -> DataFrame:
    """Per slice, the rows that belong to cases, summed up by the beginning of the case.

    ``begun`` is NULL for a case that began in an earlier slice.
    """
    in_order = Window.partitionBy(*GROUP, "slice").orderBy("at")
    trailing = _with_neighbours(small, 1).select(
        "*",
        F.sum("amount").over(in_order.rangeBetween(1 - span, 0)).alias("window_sum"),
        F.lag("at").over(in_order).alias("previous"),
    )
    summed = trailing.filter("own").drop("slice", "own")
    counts = F.when(F.col("window_sum") > F.lit(threshold), F.col("at"))
    closing = _with_neighbours(summed, -1).withColumn(
        "closing", F.min(counts).over(in_order.rangeBetween(0, span - 1))  # the first counting window that holds the row
    )
    joined = F.coalesce(F.col("previous") > F.col("closing") - span, F.lit(False))
    begins = F.when(F.col("closing").isNotNull() & ~joined, F.col("at"))
    begun = F.max(begins).over(in_order.rangeBetween(Window.unboundedPreceding, 0))
    members = closing.withColumn("begun", begun).filter("own AND closing IS NOT NULL")
    return members.groupBy(*GROUP, "slice", "begun").agg(
        F.max("account_name").alias("account_name"),
        F.min("datetime_occured").alias("first_at"),
        F.max("datetime_occured").alias("last_at"),
        F.count(F.lit(1)).alias("transactions"),
        F.sum("amount").alias("total"),
        F.max(F.when(counts.isNotNull(), F.col("window_sum"))).alias("peak"),
    )


def split_amounts(attributed: DataFrame, threshold: Decimal | int = 1000, span_seconds: float = 86400) -> DataFrame:
    """One row per case of small transactions that together exceed ``threshold`` within the span.

    Only transactions with an account and an amount above 0 and at most ``threshold`` take part;
    each currency of an account is looked at alone, a missing currency being one of its own.
    """
    limit, span = Decimal(threshold), int(span_seconds * 1_000_000)
    at = F.unix_micros("datetime_occured")
    small = attributed.filter(
        F.col("account_id").isNotNull() & (F.col("amount") > 0) & (F.col("amount") <= F.lit(limit))
    ).select(*GROUP, "account_name", "datetime_occured", "amount", at.alias("at"), F.floor(at / span).alias("home"))
    # At most a few parts per account, currency and slice, however many transactions there are.
    so_far = Window.partitionBy(*GROUP).orderBy("slice", F.asc_nulls_first("begun")).rowsBetween(Window.unboundedPreceding, 0)
    parts = _parts(small, limit, span).withColumn("begun", F.last("begun", ignorenulls=True).over(so_far))
    return parts.groupBy(*GROUP, "begun").agg(
        F.max("account_name").alias("account_name"),
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        F.sum("transactions").alias("transactions"),
        F.sum("total").cast(TOTAL).alias("total_amount"),
        F.max("peak").cast(TOTAL).alias("peak_amount"),
    ).select("account_id", "account_name", "currency", "first_at", "last_at", "transactions", "total_amount", "peak_amount")
