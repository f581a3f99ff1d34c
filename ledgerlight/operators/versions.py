"""Decoded logs and the latest version of each key.

Resends and duplicate captures are collapsed with one grouped aggregation per key:
``max_by`` over the arrival order picks the winning record without sorting, and
the aggregation combines map-side, so a key with many records costs no more than
its share of the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerlight.functions.decode import (
    ACCOUNT_FIELDS,
    TRANSACTION_FIELDS,
    arrival_order,
    decode_account_columns,
    decode_transaction_columns,
)
from ledgerlight.sources.topics import distinct_records

RECORD_COLUMNS = ["msg_partition", "msg_offset", "ingest_time"]


def decoded_transactions(txn_log: DataFrame) -> DataFrame:
    """One row per distinct transactions record: typed fields, raw value and status."""
    return decode_transaction_columns(distinct_records(txn_log))


def decoded_accounts(account_log: DataFrame) -> DataFrame:
    """One row per distinct accounts record: typed fields, raw value and status."""
    return decode_account_columns(distinct_records(account_log))


def decoded_transaction_rows(txn_log: DataFrame) -> DataFrame:
    """Every stored row of the transactions log decoded, copies included.

    Copies are identical, so this serves every result that depends only on which
    records exist (latest, earliest, whether any), and saves a shuffle of the log.
    """
    return decode_transaction_columns(txn_log)


def decoded_account_rows(account_log: DataFrame) -> DataFrame:
    """Every stored row of the accounts log decoded, copies included."""
    return decode_account_columns(account_log)


def ok_records(decoded: DataFrame) -> DataFrame:
    return decoded.filter(F.col("status") == "ok")


def latest_by_key(df: DataFrame, key: str, values: list[str], order=None) -> DataFrame:
    """The values of the record greatest in ``order`` (default: arrival order) for each ``key``."""
    order = arrival_order() if order is None else order
    winner = F.max_by(F.struct(*[F.col(c) for c in values]), order).alias("_latest")
    return df.groupBy(key).agg(winner).select(key, "_latest.*")


def latest_transactions(decoded_txns: DataFrame, columns=None) -> DataFrame:
    """The last ok record of each transaction_id (copies in the input do no harm).

    ``columns`` limits the carried fields, as in ``latest_accounts``.
    """
    values = list(columns) if columns else [c for c in TRANSACTION_FIELDS if c != "transaction_id"]
    return latest_by_key(ok_records(decoded_txns), "transaction_id", values)


def latest_accounts(decoded_accts: DataFrame, columns=None) -> DataFrame:
    """The last ok record of each account_id (copies in the input do no harm).

    ``columns`` limits the carried attributes; the optimizer cannot prune fields
    inside the aggregated struct, so callers name only what they use.
    """
    values = list(columns) if columns else [c for c in ACCOUNT_FIELDS if c != "account_id"]
    return latest_by_key(ok_records(decoded_accts), "account_id", values)


def latest_transaction_versions(decoded_txns: DataFrame) -> DataFrame:
    """Last ok record of each transaction_id, with its record count and ingest span.

    ``versions`` counts distinct records; ``decoded_txns`` already holds one row per
    record, so a plain count is exact.
    """
    values = [c for c in TRANSACTION_FIELDS if c != "transaction_id"]
    grouped = ok_records(decoded_txns).groupBy("transaction_id").agg(
        F.max_by(F.struct(*values), arrival_order()).alias("_latest"),
        F.count(F.lit(1)).alias("versions"),
        F.min("ingest_time").alias("first_ingest"),
        F.max("ingest_time").alias("last_ingest"),
    )
    return grouped.select("transaction_id", "_latest.*", "versions", "first_ingest", "last_ingest")


def latest_account_versions(decoded_accts: DataFrame) -> DataFrame:
    """Current state of each account_id: its last ok record, record count and first sighting."""
    values = [c for c in ACCOUNT_FIELDS if c != "account_id"]
    grouped = ok_records(decoded_accts).groupBy("account_id").agg(
        F.max_by(F.struct(*values), arrival_order()).alias("_latest"),
        F.count(F.lit(1)).alias("versions"),
        F.min("ingest_time").alias("first_seen"),
    )
    return grouped.select("account_id", "_latest.*", "versions", "first_seen")


def account_history(decoded_accts: DataFrame) -> DataFrame:
    """Validity intervals of each account version (slowly changing dimension, type 2).

    A record equal to its predecessor in every attribute is no new version. The
    window is partitioned by account_id; an account's records are its own updates,
    which stay few even for an account with very many transactions.
    """
    attrs = ["account_name", "email", "account_type", "balance"]
    by_account = Window.partitionBy("account_id").orderBy("ingest_time", "msg_partition", "msg_offset")
    records = ok_records(decoded_accts).select("account_id", *attrs, *RECORD_COLUMNS)
    previous = F.lag(F.struct(*attrs)).over(by_account)
    changed = previous.isNull() | ~F.struct(*attrs).eqNullSafe(previous)
    versions = records.withColumn("_new", changed).filter("_new")
    by_version = Window.partitionBy("account_id").orderBy("ingest_time", "msg_partition", "msg_offset")
    return versions.select(
        "account_id",
        F.row_number().over(by_version).cast("int").alias("version"),
        *attrs,
        F.col("ingest_time").alias("valid_from"),
        F.lead("ingest_time").over(by_version).alias("valid_to"),
        F.lead("ingest_time").over(by_version).isNull().alias("is_current"),
    )


def transaction_status_history(decoded_txns: DataFrame) -> DataFrame:
    """The statuses each transaction went through, consecutive repeats dropped.

    A ``lag`` window over each transaction's records in arrival order drops a
    record whose status equals the one before it (which is always the last kept
    status), so only real changes are gathered. The window's sort spills like any
    sort, and the list built afterwards is exactly as long as the output array,
    however often a transaction was resent unchanged. The grouping reuses the
    window's partitioning, so it adds no shuffle.
    """
    by_txn = Window.partitionBy("transaction_id").orderBy("ingest_time", "msg_partition", "msg_offset")
    steps = (
        ok_records(decoded_txns)
        .select("transaction_id", "transaction_status", *RECORD_COLUMNS)
        .withColumn("_prev", F.lag(F.struct("transaction_status")).over(by_txn))
        .filter(F.col("_prev").isNull() | ~F.col("transaction_status").eqNullSafe(F.col("_prev.transaction_status")))
    )
    ordered = steps.groupBy("transaction_id").agg(
        F.array_sort(
            F.collect_list(F.struct(arrival_order().alias("o"), F.col("transaction_status").alias("s")))
        ).alias("_steps")
    )
    return ordered.select(
        "transaction_id",
        F.transform("_steps", lambda x: x["s"]).alias("statuses"),
    ).select(
        "transaction_id",
        "statuses",
        F.element_at("statuses", 1).alias("first_status"),
        F.element_at("statuses", -1).alias("final_status"),
        (F.size("statuses") - 1).cast("int").alias("changes"),
    )
