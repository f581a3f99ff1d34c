"""A test bank: today's accounts with new ones, and as many generated transactions as a trial needs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlight.sources.generate import account_index, transaction_columns


def numbered(accounts: DataFrame) -> tuple[DataFrame, int]:
    """``account_id, number`` for every account, numbered from 0, and how many there are.

    The numbers depend on the ids alone, not on the order or division of the table. The ids are
    numbered within buckets by many tasks; one row per bucket is enough to put them together.
    """
    ids = accounts.filter(F.col("account_id").isNotNull()).select("account_id").distinct()
    count = ids.count()
    placed = ids.withColumn("bucket", F.pmod(F.xxhash64("account_id"), F.lit(1 + int(count**0.5))))
    earlier = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).select(
        "bucket", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset")
    )
    here = F.row_number().over(Window.partitionBy("bucket").orderBy("account_id")) - 1
    return placed.withColumn("here", here).join(offsets, "bucket").select("account_id", (F.col("here") + F.col("offset")).alias("number")), count


def transactions_on(accounts: DataFrame, n: int, seed: int, start: str, per_second: float) -> DataFrame:
    """``n`` generated transactions, each on an account drawn uniformly from ``accounts``; ``seq`` counts them from 0."""
    ids, count = numbered(accounts)
    seq = F.col("id")
    drawn = accounts.sparkSession.range(n if count else 0).withColumn("number", account_index(seed, seq, max(count, 1)))
    return drawn.join(ids, "number").select(seq.alias("seq"), *transaction_columns(seed, F.col("account_id"), seq, start, per_second))
