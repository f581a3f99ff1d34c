"""Revision history of result rows as records of both topics arrive one by one.

Replaying records one at a time is not needed. A result row changes only when
(a) a record of its transaction arrives, or (b) while that record is the
transaction's latest, the name of its account changes. So:

1. each account's records are reduced to *name changes*, each valid until the next;
2. each transaction record is valid until the transaction's next record;
3. a transaction record takes the name current at its arrival (an interval join on
   account_id), and every name change of its account inside the record's validity
   becomes one candidate revision (a second interval join);
4. per transaction, candidates in arrival order are compared with the previous state,
   and only real changes are kept and numbered.

The joins are equi-joins on account_id with a range condition, with busy accounts
spread over many tasks; the rows they produce are the revisions themselves, so
nothing is expanded beyond the output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlight.functions.scoring import risk_score
from ledgerlight.operators.joins import salted_sides

STATE = [
    "account_id",
    "account_name",
    "transaction_type",
    "amount",
    "currency",
    "transaction_status",
    "datetime_occured",
    "risk_score",
]


def _key() -> F.Column:
    return F.struct("ingest_time", "topic", "msg_partition", "msg_offset")


def name_changes(ok_accts: DataFrame) -> DataFrame:
    """Account records whose name differs from the account's previous record, with validity."""
    by_account = Window.partitionBy("account_id").orderBy("_k")
    recs = ok_accts.select("account_id", "account_name", _key().alias("_k"))
    prev = F.lag(F.struct(F.col("account_name").alias("n"))).over(by_account)
    changed = recs.withColumn("_new", prev.isNull() | ~F.col("account_name").eqNullSafe(prev["n"]))
    events = changed.filter("_new").select("account_id", "account_name", "_k")
    return events.select(
        "account_id",
        F.col("account_name").alias("name"),
        F.col("_k").alias("name_from"),
        F.lead("_k").over(Window.partitionBy("account_id").orderBy("_k")).alias("name_to"),
    )


def attribution_changes(ok_txns: DataFrame, ok_accts: DataFrame) -> DataFrame:
    by_txn = Window.partitionBy("transaction_id").orderBy("_k")
    txn = ok_txns.select(
        "transaction_id",
        "account_id",
        "transaction_type",
        "amount",
        "currency",
        "transaction_status",
        "datetime_occured",
        _key().alias("_k"),
    ).withColumn("_until", F.lead("_k").over(by_txn))
    names = name_changes(ok_accts)
    # Both interval joins run on (account_id, bucket): a busy account's transaction
    # records are spread over many tasks and its few name changes copied to each.
    buckets = int(ok_txns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    t_side, n_side = salted_sides(txn, names, "account_id", "transaction_id", buckets)
    t, n = t_side.alias("t"), n_side.alias("n")
    same_account = (F.col("t.account_id") == F.col("n.account_id")) & (F.col("t._bucket") == F.col("n._bucket"))

    at_arrival = t.join(
        n,
        same_account
        & (F.col("n.name_from") < F.col("t._k"))
        & (F.col("n.name_to").isNull() | (F.col("n.name_to") > F.col("t._k"))),
        "left",
    ).select(*[F.col(f"t.{c}") for c in txn.columns], F.col("n.name").alias("account_name"))

    renamed = t.join(
        n,
        same_account
        & (F.col("n.name_from") > F.col("t._k"))
        & (F.col("t._until").isNull() | (F.col("n.name_from") < F.col("t._until"))),
        "inner",
    ).select(
        *[F.col(f"t.{c}") for c in txn.columns if c != "_k"],
        F.col("n.name_from").alias("_k"),
        F.col("n.name").alias("account_name"),
    )

    candidates = at_arrival.unionByName(renamed).withColumn("risk_score", risk_score())
    state = F.struct(*[F.col(c) for c in STATE])
    prev = F.lag(state).over(by_txn)
    flagged = candidates.withColumn("_changed", prev.isNull() | ~state.eqNullSafe(prev))
    kept = flagged.filter("_changed")
    numbered = kept.withColumn("revision", F.row_number().over(by_txn).cast("int"))
    return numbered.select(
        "transaction_id",
        "revision",
        F.when(F.col("revision") == 1, F.lit("insert")).otherwise(F.lit("update")).alias("change"),
        F.col("_k.topic").alias("topic"),
        F.col("_k.msg_partition").alias("msg_partition"),
        F.col("_k.msg_offset").alias("msg_offset"),
        "account_name",
        "transaction_status",
        "risk_score",
    )
