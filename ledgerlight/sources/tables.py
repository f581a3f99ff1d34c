"""Stored tables: the bank's accounts table, the rule table and the metric samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One Parquet table of a folder of tables."""
    return spark.read.parquet(table_path(tables_dir, name))


def key_prefix_predicates(column: str, alphabet: str = "0123456789abcdef") -> list[str]:
    """WHERE clauses splitting a table on the first character of a text key.

    Keys here are UUID text, so the sixteen hexadecimal digits split them evenly; one
    more clause takes every other key (and NULL), so no row is lost.
    """
    first = f"LOWER(SUBSTR({column}, 1, 1))"
    listed = ", ".join(f"'{c}'" for c in alphabet)
    return [f"{first} = '{c}'" for c in alphabet] + [f"{column} IS NULL OR {first} NOT IN ({listed})"]


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict | None = None,
              predicates: list[str] | None = None) -> DataFrame:
    """A table of a relational database, read through JDBC, one task per predicate."""
    if predicates:
        return spark.read.jdbc(url, table, predicates=predicates, properties=properties or {})
    return spark.read.jdbc(url, table, properties=properties or {})
