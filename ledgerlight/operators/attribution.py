"""Transaction attribution: name each transaction after its account and score it.

Batch form of the job. The latest record of each transaction is joined (left outer,
exact equality on account_id) to the latest record of each account. Both sides are
already one row per key, so the join never multiplies rows. A busy account is a hot
join key: its transactions are spread over many tasks by a hash of their id, and its
single account row is copied to each of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlight.functions.scoring import DEFAULT_CAP, DEFAULT_RULES, risk_score
from ledgerlight.operators.joins import BUCKET, balanced_left_join, salted_sides
from ledgerlight.operators.versions import account_history, latest_accounts, latest_transactions, ok_records

RESULT_COLUMNS = [
    "transaction_id",
    "account_id",
    "account_name",
    "transaction_type",
    "amount",
    "currency",
    "transaction_status",
    "datetime_occured",
    "risk_score",
]


def project_attributed(joined: DataFrame) -> DataFrame:
    """The nine result columns in sink order."""
    return joined.select(*RESULT_COLUMNS)


def enrich(transactions: DataFrame, accounts: DataFrame, account_columns=("account_name",)) -> DataFrame:
    """Left outer equi-join on account_id; NULL keys never match. A hot account's
    transactions are spread over many tasks (see ``joins.balanced_left_join``)."""
    right = accounts.select("account_id", *account_columns)
    return balanced_left_join(transactions, right, "account_id", "transaction_id")


def attribution(
    decoded_txns: DataFrame,
    decoded_accts: DataFrame,
    rules=DEFAULT_RULES,
    cap: int = DEFAULT_CAP,
) -> DataFrame:
    """One scored, account-named row per transaction_id."""
    joined = enrich(latest_transactions(decoded_txns), latest_accounts(decoded_accts, ["account_name"]))
    return project_attributed(joined.withColumn("risk_score", risk_score(rules, cap)))


def attribution_with_account(decoded_txns: DataFrame, decoded_accts: DataFrame, columns=("account_type",)) -> DataFrame:
    """The attribution rows with more columns of the owner's latest account record."""
    names = latest_accounts(decoded_accts, ["account_name", *columns])
    joined = enrich(latest_transactions(decoded_txns), names, ("account_name", *columns))
    return joined.withColumn("risk_score", risk_score()).select(*RESULT_COLUMNS, *columns)


def enrich_left_join(decoded_txns: DataFrame, decoded_accts: DataFrame) -> DataFrame:
    """Every ok transaction record paired with every ok record of its account.

    This is the join before any collapsing, so its size is the sum over accounts of
    (transaction records x account records); it is the job's raw join, kept for
    audit, and runs as a shuffled join with hot accounts spread over many tasks.
    """
    t = ok_records(decoded_txns).select("msg_partition", "msg_offset", "transaction_id", "account_id")
    a = ok_records(decoded_accts).select(
        "account_id",
        F.col("msg_partition").alias("account_partition"),
        F.col("msg_offset").alias("account_offset"),
        "account_name",
    )
    return balanced_left_join(t, a, "account_id", "msg_offset").select(
        "msg_partition",
        "msg_offset",
        "transaction_id",
        "account_id",
        "account_partition",
        "account_offset",
        "account_name",
    )


def point_in_time_attribution(decoded_txns: DataFrame, decoded_accts: DataFrame) -> DataFrame:
    """Each transaction with the account version that was known when it occurred.

    Transactions and account versions are put in one order of time per account, and each
    transaction takes the last version before it. No pair of the two is ever formed; a busy
    account's transactions are spread over several tasks, each with a copy of its versions.
    """
    known = ["account_version", "account_name", "email", "account_type", "balance"]
    history = account_history(decoded_accts).withColumnRenamed("version", "account_version")
    versions = history.select("account_id", F.col("valid_from").alias("_at"), F.struct(*known).alias("_known"))
    txns = latest_transactions(decoded_txns).withColumn("_at", F.col("datetime_occured"))
    buckets = int(txns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    txns, versions = salted_sides(txns, versions, "account_id", "transaction_id", buckets)
    is_txn = F.col("transaction_id").isNotNull()
    in_time = Window.partitionBy("account_id", BUCKET).orderBy("_at", is_txn, "_known.account_version")
    so_far = in_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        txns.unionByName(versions, allowMissingColumns=True)
        .withColumn("_known", F.last("_known", ignorenulls=True).over(so_far))
        .filter(is_txn)
        .withColumn("risk_score", risk_score())
        .select("transaction_id", "account_id", "datetime_occured", "amount", "currency", "risk_score", "_known.*")
    )


def conform_to_sink(attributed: DataFrame) -> DataFrame:
    """Sink column order and types: the INT score is stored as DECIMAL(5,2)."""
    return attributed.select(
        *[c for c in RESULT_COLUMNS if c != "risk_score"],
        F.col("risk_score").cast("decimal(5,2)").alias("risk_score"),
    )
