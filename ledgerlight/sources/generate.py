"""Seeded generation of accounts and transactions, as tables of any size or as a stream.

Every value is drawn from ``md5(seed, field, row id)``, so a row depends only on its id:
the same seed gives the same rows for any number of partitions or executors, and a
transaction's account is recomputed from its account index without a join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Value domains of the generated fields.
ACCOUNT_TYPES = ["Personal", "Corporate", "Savings", "Investment"]
TRANSACTION_TYPES = ["Deposit", "Withdrawal", "Transfer"]
CURRENCIES = ["USD", "EUR", "VND"]
STATUSES = ["Pending", "Completed", "Failed"]

# Name parts for invented account holders.
FIRST_NAMES = ["Ada", "Bram", "Cleo", "Dara", "Eli", "Fen", "Gus", "Hana", "Ivo", "Juno", "Kai", "Lena",
               "Milo", "Nora", "Otto", "Pia", "Quin", "Rhea", "Sol", "Tove"]
LAST_NAMES = ["Abbot", "Birch", "Castell", "Drake", "Ellery", "Frost", "Garland", "Holt", "Ingram", "Jarvis",
              "Kestrel", "Lowell", "Marsh", "Norcross", "Oakes", "Pryor", "Quarry", "Rook", "Sterling", "Thorne"]


def _draw(seed: int, field: str, row_id: Column) -> Column:
    """A uniform non-negative integer below 2^32 for (seed, field, row id)."""
    digest = F.md5(F.concat_ws("|", F.lit(str(seed)), F.lit(field), row_id.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")


def _pick(values: list[str], draw: Column) -> Column:
    return F.element_at(F.array(*[F.lit(v) for v in values]), (draw % len(values) + 1).cast("int"))


def _uuid(seed: int, field: str, row_id: Column) -> Column:
    """Version-4 UUID text derived from (seed, field, row id)."""
    h = F.md5(F.concat_ws("|", F.lit(str(seed)), F.lit(field), row_id.cast("string")))
    variant = F.substring(F.lit("89ab"), (F.conv(F.substring(h, 17, 1), 16, 10).cast("int") % 4) + 1, 1)
    return F.concat_ws(
        "-",
        F.substring(h, 1, 8),
        F.substring(h, 9, 4),
        F.concat(F.lit("4"), F.substring(h, 14, 3)),
        F.concat(variant, F.substring(h, 18, 3)),
        F.substring(h, 21, 12),
    )


def account_id(seed: int, index: Column) -> Column:
    return _uuid(seed, "account", index)


def _money(low_cents: int, high_cents: int, draw: Column) -> Column:
    return ((F.lit(low_cents) + draw % (high_cents - low_cents + 1)) / 100).cast("decimal(15,2)")


def generate_accounts(spark: SparkSession, n: int = 100, seed: int = 0) -> DataFrame:
    """``n`` accounts: UUID, invented name and email, one of four types, balance 1,000-100,000."""
    idx = F.col("id")
    first = _pick(FIRST_NAMES, _draw(seed, "first", idx))
    last = _pick(LAST_NAMES, _draw(seed, "last", idx))
    return spark.range(n).select(
        account_id(seed, idx).alias("account_id"),
        F.concat_ws(" ", first, last).alias("account_name"),
        F.lower(F.concat(first, F.lit("."), last, (_draw(seed, "mail", idx) % 10000).cast("string"),
                         F.lit("@example.com"))).alias("email"),
        _pick(ACCOUNT_TYPES, _draw(seed, "type", idx)).alias("account_type"),
        _money(100_000, 10_000_000, _draw(seed, "balance", idx)).alias("balance"),
    )


def account_index(seed: int, idx: Column, n_accounts: int) -> Column:
    """The number of the account, from 0, that a generated transaction is on."""
    return _draw(seed, "account_of", idx) % n_accounts


def transaction_columns(seed: int, account: Column, idx: Column, start: str, per_second: float) -> list[Column]:
    """The fields of the generated transaction with the number ``idx``, on the given account."""
    occurred = F.timestamp_seconds(F.unix_timestamp(F.lit(start).cast("timestamp")) + F.floor(idx / per_second))
    return [
        _uuid(seed, "transaction", idx).alias("transaction_id"),
        account.alias("account_id"),
        _pick(TRANSACTION_TYPES, _draw(seed, "ttype", idx)).alias("transaction_type"),
        _money(1_000, 50_000_000, _draw(seed, "amount", idx)).alias("amount"),
        _pick(CURRENCIES, _draw(seed, "currency", idx)).alias("currency"),
        _pick(STATUSES, _draw(seed, "status", idx)).alias("transaction_status"),
        occurred.alias("datetime_occured"),
    ]


def generate_transactions(
    spark: SparkSession, n: int, n_accounts: int = 100, seed: int = 0,
    start: str = "2026-01-01 00:00:00", per_second: float = 1.0,
) -> DataFrame:
    """``n`` transactions on uniformly chosen generated accounts, evenly spaced in time."""
    account = account_id(seed, account_index(seed, F.col("id"), n_accounts))
    return spark.range(n).select(*transaction_columns(seed, account, F.col("id"), start, per_second))


def generate_transaction_stream(
    spark: SparkSession, n_accounts: int = 100, seed: int = 0,
    start: str = "2026-01-01 00:00:00", per_second: int = 1,
) -> DataFrame:
    """The same transactions as an endless stream, ``per_second`` rows a second."""
    rate = spark.readStream.format("rate").option("rowsPerSecond", str(per_second)).load()
    account = account_id(seed, account_index(seed, F.col("value"), n_accounts))
    return rate.select(*transaction_columns(seed, account, F.col("value"), start, float(per_second)))


def as_message_log(rows: DataFrame, topic: str, partitions: int = 2, lag_ms: int = 0, at: str | None = None) -> DataFrame:
    """Rows encoded as flat JSON messages in the topic-log shape.

    A transaction reaches the broker ``lag_ms`` after it occurred; other rows do at the time ``at``, or now.

    Messages are spread over ``partitions`` by a hash of their first column. Offsets
    rise with broker time within each partition: a global sort (range-partitioned, so
    no task holds a whole topic partition) followed by Spark's increasing id. They are
    unique and ordered, though not gap-free.
    """
    from ledgerlight.sinks.messages import encode, format_event_time

    key = rows.columns[0]
    fields = [format_event_time(F.col(c)).alias(c) if c == "datetime_occured" else F.col(c) for c in rows.columns]
    if "datetime_occured" in rows.columns:
        arrival = F.col("datetime_occured") + F.expr(f"INTERVAL {int(lag_ms)} MILLISECONDS")
    else:
        arrival = F.lit(at).cast("timestamp") if at else F.current_timestamp()
    base = rows.select(
        F.lit(topic).alias("topic"),
        F.pmod(F.xxhash64(key), F.lit(partitions)).cast("int").alias("msg_partition"),
        arrival.alias("ingest_time"),
        encode(fields).alias("value"),
        F.col(key).alias("_key"),
    )
    ordered = base.orderBy("msg_partition", "ingest_time", "_key")
    return ordered.select(
        "topic", "msg_partition", F.monotonically_increasing_id().alias("msg_offset"), "ingest_time", "value"
    )
