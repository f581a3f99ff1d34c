"""Topic logs without personal data, in which every other job still finds the same things.

Ids, names and email addresses become stand-ins: keyed hashes (HMAC-SHA-256) of the field and its
text. Equal texts keep equal stand-ins, so records still match and resends stay resends, and
nobody can compute or check one without the secret. All other declared fields keep their values;
what cannot be decoded is replaced by something that fails in the same way.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlight.functions.decode import ACCOUNT_FIELDS, TRANSACTION_FIELDS
from ledgerlight.operators.checks import ACCOUNT_LENGTHS, char_length, is_uuid

UNREADABLE = "unreadable"
WIRE_TIME_MILLIS = "yyyy-MM-dd HH:mm:ss.SSS"


def keyed_hash(secret: str, message: Column) -> Column:
    """HMAC-SHA-256 of a binary column, as 64 hexadecimal digits."""
    key = hashlib.sha256(secret.encode()).digest().ljust(64, b"\0")
    inner, outer = (F.lit(bytes(byte ^ pad for byte in key)) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, message), 256))), 256)


def _stand_in(secret: str, field: str) -> Column:
    """A stand-in that the column types of the stored tables accept or refuse as they do the original."""
    text = F.col(field)
    code = keyed_hash(secret, F.concat(F.lit(f"{field}:"), text).cast("binary"))
    if field in ACCOUNT_LENGTHS:
        whole = F.concat(code, F.lit("@example.com")) if field == "email" else code
        return F.when(char_length(text) > ACCOUNT_LENGTHS[field], F.rpad(whole, ACCOUNT_LENGTHS[field] + 1, "x")).otherwise(whole)
    dashed = F.concat_ws("-", *[code.substr(start, size) for start, size in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))])
    return F.when(text.isNull() | is_uuid(text), F.when(text.isNotNull(), dashed)).otherwise(code)


def _wire_fields(secret: str, field: str) -> list[Column]:
    """The value of a field in the new message, NULL where the field is left out."""
    if field in ("transaction_id", "account_id", "account_name", "email"):
        return [_stand_in(secret, field).alias(field)]
    if field in ("amount", "balance", "datetime_occured"):
        value = F.date_format(field, WIRE_TIME_MILLIS) if field == "datetime_occured" else F.col(field)
        # Numbers stay numbers, so a text that fails to decode needs a column of its own. At most one is filled.
        failing = F.when((F.col("status") == "bad_field") & F.col(field).isNull(), F.lit(UNREADABLE))
        return [value.alias(field), failing.alias(field)]
    return [F.col(field)]


def pseudonymised(decoded: DataFrame, secret: str) -> DataFrame:
    """The records of one decoded log in the shape of a log, with stand-ins for personal data.

    Records keep their place, time and decode status. NULL and empty payloads stay as they are.
    """
    declared = TRANSACTION_FIELDS if "transaction_id" in decoded.columns else ACCOUNT_FIELDS
    fields = [column for field in declared for column in _wire_fields(secret, field)]
    message = F.to_json(F.struct(*fields), {"ignoreNullFields": "true"})
    # Different broken payloads stay different.
    broken = F.concat_ws(" ", F.lit(UNREADABLE), keyed_hash(secret, F.concat(F.lit(b"payload:"), F.col("value"))))
    value = (
        F.when(F.col("status") == "empty", F.col("value"))
        .when(F.col("status") == "malformed", broken.cast("binary"))
        .otherwise(message.cast("binary"))
    )
    return decoded.select("topic", "msg_partition", "msg_offset", "ingest_time", value.alias("value"))
