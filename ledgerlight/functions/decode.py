"""Payload decoding: raw message bytes to typed fields and a parse status.

Every field is first read as JSON text, so the decoder can tell a field that is
absent or JSON ``null`` (the value is NULL) from one that is present but unusable
(a *bad* field). Numbers and timestamps are then converted with ``try_`` casts,
which keeps the whole decode inside built-in, code-generated expressions.

Status, first applicable wins:

* ``empty``: NULL or zero-length value;
* ``malformed``: the text is not a JSON object;
* ``bad_field``: a present field cannot be converted (amount, balance, event time);
* ``missing_key``: a field the row is keyed or timed by is NULL;
* ``ok``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

END_MARK = "_end"

TRANSACTION_FIELDS = [
    "transaction_id",
    "account_id",
    "transaction_type",
    "amount",
    "currency",
    "transaction_status",
    "datetime_occured",
]
ACCOUNT_FIELDS = ["account_id", "account_name", "email", "account_type", "balance"]

MONEY = T.DecimalType(15, 2)

# Event times on the wire: a space separator and an optional fraction of a second.
EVENT_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?\z"

# A number as JSON writes it, grouping commas already removed.
NUMBER_PATTERN = r"^\s*-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?\s*\z"

# Digits that a double cannot all hold; shorter numbers come back from one exactly as written.
LONG_NUMBER_PATTERN = "[0-9.]{16}"

# Texts of a double that may have lost digits that count: long or in powers of ten, or just halfway
# between two cents, where any lost digit decides the rounding. Grouped numbers are longer than they look.
INEXACT_PATTERN = LONG_NUMBER_PATTERN + r"|[eE,]|\.[0-9]{2}5$"

# The usual amount, which needs no further look: it has all its digits and nothing to round.
CENTS_PATTERN = r"^-?(0|[1-9][0-9]{0,10})(\.[0-9]{1,2})?\z"

JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}


def _with_payload(records: DataFrame, fields: list[str], name: str) -> DataFrame:
    """Adds the fields of each payload that is exactly one JSON object, as text; NULL for any other.

    The parser stops at the end of the first value, so text behind an object would go
    unseen. The payload is therefore parsed as the first of two array elements, the
    second a mark: whatever follows the object breaks the array or adds an element.
    """
    schema = T.ArrayType(T.StructType([T.StructField(name, T.StringType()) for name in [*fields, END_MARK]]))
    marked = F.concat(F.lit("["), payload_text(F.col("value")), F.lit(f',{{"{END_MARK}":"1"}}]'))
    parsed = _computed_once(records, F.from_json(marked, schema, JSON_OPTIONS), "_elements")
    alone = (F.size("_elements") == 2) & (F.get("_elements", F.lit(1))[END_MARK] == "1")
    return _computed_once(parsed, F.when(alone, F.get("_elements", F.lit(0))), name).drop("_elements")


def payload_text(value: Column) -> Column:
    """The payload as UTF-8 text; invalid byte sequences become U+FFFD."""
    return F.make_valid_utf8(value.cast("string"))


def to_money(text: Column, exact: Column) -> Column:
    """A JSON number, or a string holding one with optional grouping commas, as
    DECIMAL(15,2) rounded half-up; NULL when not numeric or too large.

    The parser reads numbers into text fields through a double. ``exact`` is the same number
    with all its digits where that could matter, else NULL."""
    plain = F.replace(text, F.lit(","), F.lit(""))
    short = F.when(~plain.rlike("^-?" + LONG_NUMBER_PATTERN), plain.try_cast(MONEY))
    return F.when(text.rlike(CENTS_PATTERN), text.try_cast(MONEY)).when(plain.rlike(NUMBER_PATTERN), F.coalesce(exact, short))


def _exact_number(value: Column, name: str, text: Column) -> Column:
    """A money field read as a decimal where its ``text`` may lack digits of a very long number, else NULL.

    The short text is looked at first, since searching every whole payload costs as much as parsing it."""
    schema = T.StructType([T.StructField(name, MONEY)])
    long = text.rlike(INEXACT_PATTERN) & value.cast("string").rlike(LONG_NUMBER_PATTERN)
    return F.when(long, F.from_json(payload_text(value), schema, JSON_OPTIONS)[name])


def to_event_time(text: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` with an optional fraction cut to milliseconds."""
    well_formed = text.rlike(EVENT_TIME_PATTERN)
    seconds = F.substring(text, 1, 19).try_cast("timestamp")
    millis = F.rpad(F.substring(text, 21, 3), 3, "0")
    exact = F.timestamp_millis(F.unix_millis(seconds) + millis.cast("long"))
    return F.when(well_formed, F.when(F.length(text) == 19, seconds).otherwise(exact))


def _computed_once(records: DataFrame, value: Column, name: str) -> DataFrame:
    """Attach a column that is computed exactly once per row, however often it is read.

    A one-element ``explode`` is a generator, which the optimizer does not inline
    into later filters and projections; without it, a filter on the status would be
    pushed below the projection and parse the JSON, the amount and the event time again
    for every place that reads them. An expensive part that ``value`` reads twice needs a
    column of its own. ``value`` is computed in front of the generator, because Spark compiles
    projections, but interprets a generator that holds ``from_json``.
    """
    computed = records.select("*", value.alias("_computed"))
    return computed.select(*records.columns, F.explode(F.array("_computed")).alias(name))


def _status(value: Column, parsed: Column, bad: Column, missing: Column) -> Column:
    return (
        F.when(value.isNull() | (F.octet_length(value) == 0), F.lit("empty"))
        .when(parsed.isNull(), F.lit("malformed"))
        .when(bad, F.lit("bad_field"))
        .when(missing, F.lit("missing_key"))
        .otherwise(F.lit("ok"))
    )


def decode_transaction_columns(records: DataFrame) -> DataFrame:
    """Typed transaction fields and ``status`` for each record of the transactions log.

    Row-wise only, so it serves batch and streaming reads alike.
    """
    j, typed = "_payload", "_typed"
    amount_text = F.col(f"{j}.amount")
    time_text = F.col(f"{j}.datetime_occured")
    converted = F.struct(
        to_money(amount_text, _exact_number(F.col("value"), "amount", amount_text)).alias("amount"),
        to_event_time(time_text).alias("occurred"),
    )
    amount, occurred = F.col(f"{typed}.amount"), F.col(f"{typed}.occurred")
    bad = (amount_text.isNotNull() & amount.isNull()) | (time_text.isNotNull() & occurred.isNull())
    missing = F.col(f"{j}.transaction_id").isNull() | time_text.isNull()
    fields = [
        F.col(f"{j}.transaction_id").alias("transaction_id"),
        F.col(f"{j}.account_id").alias("account_id"),
        F.col(f"{j}.transaction_type").alias("transaction_type"),
        amount.alias("amount"),
        F.col(f"{j}.currency").alias("currency"),
        F.col(f"{j}.transaction_status").alias("transaction_status"),
        occurred.alias("datetime_occured"),
    ]
    return (
        _computed_once(_with_payload(records, TRANSACTION_FIELDS, j), converted, typed)
        .select(
            "topic",
            "msg_partition",
            "msg_offset",
            "ingest_time",
            "value",
            *fields,
            _status(F.col("value"), F.col(j), bad, missing).alias("status"),
        )
    )


def decode_account_columns(records: DataFrame) -> DataFrame:
    """Typed account fields and ``status`` for each record of the accounts log.

    ``created_at`` and any other undeclared field are ignored.
    """
    j, typed = "_payload", "_balance"
    balance_text, balance = F.col(f"{j}.balance"), F.col(typed)
    bad = balance_text.isNotNull() & balance.isNull()
    missing = F.col(f"{j}.account_id").isNull()
    fields = [
        F.col(f"{j}.account_id").alias("account_id"),
        F.col(f"{j}.account_name").alias("account_name"),
        F.col(f"{j}.email").alias("email"),
        F.col(f"{j}.account_type").alias("account_type"),
        balance.alias("balance"),
    ]
    return (
        _computed_once(
            _with_payload(records, ACCOUNT_FIELDS, j),
            to_money(balance_text, _exact_number(F.col("value"), "balance", balance_text)),
            typed,
        )
        .select(
            "topic",
            "msg_partition",
            "msg_offset",
            "ingest_time",
            "value",
            *fields,
            _status(F.col("value"), F.col(j), bad, missing).alias("status"),
        )
    )


def with_processing_time(records: DataFrame) -> DataFrame:
    """Add the wall-clock ``processing_time`` of the micro-batch (or query) reading a row."""
    return records.withColumn("processing_time", F.current_timestamp())


def arrival_order(topic: Column | None = None) -> Column:
    """The order records reached the broker: (ingest_time, [topic,] partition, offset)."""
    parts = [F.col("ingest_time")]
    if topic is not None:
        parts.append(topic)
    parts += [F.col("msg_partition"), F.col("msg_offset")]
    return F.struct(*parts)
