"""Which fields and value types the messages of a topic carry, declared or not."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlight.functions.decode import payload_text


def field_profile(decoded: DataFrame, topic: str, declared: list[str]) -> DataFrame:
    """One row per top-level field and JSON type found in the records that are JSON objects.

    ``decoded`` holds one row per record. ``declared`` marks the fields that decoding takes,
    so producer changes that it silently drops stand out.
    """
    objects = decoded.filter(~F.col("status").isin("empty", "malformed"))
    members = F.try_parse_json(payload_text(F.col("value"))).cast("map<string,variant>")
    fields = objects.select("ingest_time", F.explode(members).alias("field_name", "_value"))
    kind = F.coalesce(F.schema_of_variant("_value"), F.lit("VOID"))
    json_type = (
        F.when(kind == "VOID", "null")
        .when(kind == "STRING", "string")
        .when(kind == "BOOLEAN", "boolean")
        .when(kind.startswith("OBJECT"), "object")
        .when(kind.startswith("ARRAY"), "array")
        .otherwise("number")
    )
    text = F.when(kind == "STRING", F.try_variant_get("_value", "$", "string"))
    grouped = fields.groupBy("field_name", json_type.alias("json_type")).agg(
        F.count(F.lit(1)).alias("records"),
        F.min("ingest_time").alias("first_seen"),
        F.max("ingest_time").alias("last_seen"),
        F.max(F.length(text)).alias("longest"),
    )
    return grouped.select(
        F.lit(topic).alias("topic"), "field_name", "json_type", "records",
        F.col("field_name").isin(declared).alias("declared"), "first_seen", "last_seen", "longest",
    )
