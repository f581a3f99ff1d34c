"""Encoding rows as flat JSON messages and publishing them to a topic or a folder."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlight.functions.decode import ACCOUNT_FIELDS, TRANSACTION_FIELDS

WIRE_TIME = "yyyy-MM-dd HH:mm:ss"
JSON_OPTIONS = {"ignoreNullFields": "false"}


def format_event_time(c: Column) -> Column:
    """Timestamps on the wire: whole seconds, a space separator, no zone."""
    return F.date_format(c, WIRE_TIME)


def round_money(c: Column) -> Column:
    """Amounts and balances rounded half-up to two decimals."""
    return F.round(c, 2).cast("decimal(15,2)")


def encode(fields: list[Column]) -> Column:
    """A UTF-8 JSON object of the given columns; NULL fields are written as null."""
    return F.to_json(F.struct(*fields), JSON_OPTIONS).cast("binary")


def account_messages(accounts: DataFrame) -> DataFrame:
    """One accounts-topic message per stored account."""
    return accounts.select(
        "account_id",
        encode([F.col(c) for c in ACCOUNT_FIELDS if c != "balance"] + [round_money(F.col("balance")).alias("balance")]).alias("value"),
    )


def transaction_messages(latest_txns: DataFrame) -> DataFrame:
    """One canonical transactions-topic message per transaction."""
    fields = []
    for c in TRANSACTION_FIELDS:
        if c == "datetime_occured":
            fields.append(format_event_time(F.col(c)).alias(c))
        elif c == "amount":
            fields.append(round_money(F.col(c)).alias(c))
        else:
            fields.append(F.col(c))
    return latest_txns.select("transaction_id", encode(fields).alias("value"))


def publish(messages: DataFrame, destination: str, topic: str) -> str:
    """Write (key, value) messages to a new folder under ``destination``; returns that folder."""
    folder = f"{destination.rstrip('/')}/messages-{uuid.uuid4().hex}"
    _keyed(messages).withColumn("topic", F.lit(topic)).write.parquet(folder)
    return folder


def publish_kafka(messages: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Send (key, value) messages to a broker topic; needs the Kafka connector on the class path."""
    writer = _keyed(messages).write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
    writer.option("topic", topic).save()


def _keyed(messages: DataFrame) -> DataFrame:
    return messages.select(F.col(messages.columns[0]).cast("string").alias("key"), "value")


def read_published(spark, folder: str, key_name: str) -> DataFrame:
    return spark.read.parquet(folder).select(F.col("key").alias(key_name), "value")
