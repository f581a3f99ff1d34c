"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes the documents that the stage before it kept. Its result is written as
Parquet in the session's shared folder and read again, so a lost executor never sends the
pipeline back further than the start of a stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlight.llm import exact_dedup, near_dedup, packing, source_mix, toxicity
from ledgerlight.llm.corpus import free_name, stored, stored_place, table
from ledgerlight.llm.tokens import tokenizer_file


def _one_of_each(documents: DataFrame, find: Callable[[DataFrame], DataFrame], group: str) -> DataFrame:
    """The row with the smallest ``doc_id`` of each group that ``find`` names in the column ``group``.

    Rows are told apart by their place, so repeated rows and rows without an id are grouped like
    any others.
    """
    row = free_name(documents, "row")
    placed = documents.select(stored_place().alias(row), F.col("doc_id").alias("id"))
    groups = find(documents.withColumn("doc_id", stored_place())).select(F.col("doc_id").alias(row), F.col(group).alias("group"))
    order = F.struct(F.col("id").isNull().alias("unnamed"), "id", row)
    chosen = groups.join(placed, row).groupBy("group").agg(F.min(order).alias("first")).select(f"first.{row}")
    return documents.withColumn(row, stored_place()).join(chosen, row, "left_semi").select(*documents.columns)


def drop_toxic(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose toxicity score stays under the threshold."""
    model = toxicity.fit(documents, table(spark, tables_dir, "labels"))
    score = free_name(documents, "toxicity")
    return toxicity.score_documents(documents, model, score=score).filter(F.col(score) < toxicity.THRESHOLD).drop(score)


def drop_exact_copies(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group with the same text."""
    return _one_of_each(documents, exact_dedup.exact_duplicates, "keep_id")


def drop_near_copies(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return _one_of_each(documents, near_dedup.near_duplicates, "component_id")


def mix_to_weights(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, in the order of a mix of sources that follows the target weights."""
    row = free_name(documents, "row")
    return source_mix.in_mixed_order(documents.withColumn(row, stored_place()), key=row).drop(row)


def pack(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """The pieces of all documents, in stored order, in training sequences of 2048 tokens.

    A scan reads large files first, so the order of the mix is restored before packing.
    """
    row = free_name(documents, "row")
    ordered = documents.withColumn(row, stored_place()).repartitionByRange(row).sortWithinPartitions(row)
    return packing.pack_documents(ordered, tokenizer_file("byte_bpe_50k.json"), end_id=1)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("source_mix", mix_to_weights),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over ``documents``; returns the packed pieces."""
    documents = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        documents = stored(stage(spark, documents, tables_dir), f"stage-{name}")
    return documents
