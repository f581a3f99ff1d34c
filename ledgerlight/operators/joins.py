"""A left join that stays balanced when one key holds a large share of the rows.

A hash join sends all rows of a key to one task; one busy account can hold a third
of all transactions. Adaptive skew handling only splits partitions that come
straight from a shuffle, and the account side of the attribution join comes out of
an aggregation, so the split is done here explicitly:

1. count the fact rows per key (combined map-side, one partial row per key and task);
2. the ``buckets`` keys with the most rows are hot. Any key holding more than
   ``1/buckets`` of all rows is among them, and the list has at most ``buckets``
   rows, a proven size bound, so it is broadcast. It is a top-k inside the same
   plan: no separate pass over the input counts the total first;
3. a hot key gets as many buckets as its share of the listed rows fills. Its fact rows are
   spread over them by a hash of another column and its dimension rows are copied to each,
   which makes at most ``2 * buckets`` copies for all keys together. Listed keys that fill
   less than one bucket, and all others, keep bucket 0. Rows without a key match nothing
   and are spread over all buckets;
4. the join runs on (key, bucket), so every fact row still meets every dimension row
   of its key exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKET = "_bucket"


def hot_keys(fact: DataFrame, key: str, buckets: int) -> DataFrame:
    """The ``buckets`` keys with the most fact rows (ties broken by key).

    Every key holding more than ``1/buckets`` of the rows is included, since fewer
    than ``buckets`` keys can.
    """
    counts = fact.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    busiest = counts.orderBy(F.desc("_n"), F.asc(key)).limit(buckets)
    return busiest.select(key, "_n")


def salted_sides(fact: DataFrame, dim: DataFrame, key: str, spread_by: str, buckets: int) -> tuple[DataFrame, DataFrame]:
    """Both sides with a ``_bucket`` column for a join on (key, bucket)."""
    listed = F.sum("_n").over(Window.partitionBy())  # over at most ``buckets`` rows
    needed = F.ceil(F.col("_n") * buckets / listed).cast("int")
    hot = F.broadcast(hot_keys(fact, key, buckets).select(key, needed.alias("_needed")).filter("_needed > 1"))
    over = F.when(F.col(key).isNull(), buckets).otherwise(F.coalesce("_needed", F.lit(1)))
    salted_fact = (
        fact.join(hot, key, "left")
        .withColumn(BUCKET, F.pmod(F.xxhash64(F.col(spread_by)), over).cast("int"))
        .drop("_needed")
    )
    copies = F.sequence(F.lit(0), F.coalesce("_needed", F.lit(1)) - 1)
    salted_dim = dim.join(hot, key, "left").withColumn(BUCKET, F.explode(copies)).drop("_needed")
    return salted_fact, salted_dim


def balanced_left_join(fact: DataFrame, dim: DataFrame, key: str, spread_by: str, buckets: int | None = None) -> DataFrame:
    """``fact LEFT JOIN dim USING (key)``, with hot keys spread over ``buckets`` tasks.

    ``buckets`` defaults to the session's shuffle partitions, so a key that holds nearly
    all rows can use every reducer.
    """
    n = buckets or int(fact.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted_fact, salted_dim = salted_sides(fact, dim, key, spread_by, n)
    return salted_fact.join(salted_dim, [key, BUCKET], "left").drop(BUCKET)
