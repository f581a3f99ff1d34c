"""Exact duplicates of whole texts, found with counting quotient filters.

1. Every text is normalised (each run of white space becomes one space) and reduced to a
   fingerprint and a SHA-256 digest; this small table is stored.
2. Each partition builds a counting quotient filter of its fingerprints. The filters are
   cut by their top bits, and parts with the same top bits are merged. The number of parts
   follows the number of rows, and a text copied a million times is one entry per
   partition, so no merge grows with the data or with a group of copies.
3. Only texts whose fingerprint was counted more than once are compared, byte for byte:
   they are grouped by the normalised text itself. Copies combine before the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlight.llm.corpus import hex_sha256, stored, table, texts
from ledgerlight.llm.quotient_filter import QuotientFilter

FINGERPRINTS_PER_PART = 100_000
PART = "part int, quotients binary, run_ends binary, remainders binary, counts binary"
# White space that is not already one plain space.
UNEVEN_SPACE = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"


def normalised(text: Column) -> Column:
    return F.regexp_replace(text, UNEVEN_SPACE, " ")


def _build_filters(bits: int):
    def build(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        whole = QuotientFilter.of(np.array([], np.uint64))
        for batch in batches:
            fingerprints = batch.column("fingerprint").to_numpy(zero_copy_only=False).view(np.uint64)
            whole = QuotientFilter.merged([whole, QuotientFilter.of(fingerprints)])
        for part, one in whole.split(bits):
            yield pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int32()), *(pa.array([b], pa.binary()) for b in one.to_bytes())],
                ["part", "quotients", "run_ends", "remainders", "counts"],
            )

    return build


def _merge_filters(parts: pa.Table) -> pa.Table:
    columns = [parts.column(name).to_pylist() for name in ("quotients", "run_ends", "remainders", "counts")]
    merged = QuotientFilter.merged(QuotientFilter.from_bytes(row) for row in zip(*columns))
    return pa.table({"fingerprint": pa.array(merged.repeated().view(np.int64))})


def repeated_fingerprints(fingerprints: DataFrame) -> DataFrame:
    """Values of the long column ``fingerprint`` that occur in more than one row."""
    rows = fingerprints.count()
    bits = min(24, max(0, rows // FINGERPRINTS_PER_PART).bit_length())
    filters = fingerprints.select("fingerprint").mapInArrow(_build_filters(bits), PART)
    return filters.groupBy("part").applyInArrow(_merge_filters, "fingerprint long")


def exact_duplicates(documents: DataFrame) -> DataFrame:
    """For each row: the document that stands for its text, and how many rows share it.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``. Of equal texts the
    smallest ``doc_id`` stays. A null text counts as empty. Rows with the same ``doc_id``
    and text are copies of each other and share ``kept``; a null ``doc_id`` stays only if
    its whole group has none. Other columns are ignored; no rows give no rows.
    """
    clean = texts(documents).withColumn("text", normalised(F.col("text")))
    digests = stored(
        clean.select("doc_id", hex_sha256(F.col("text")).alias("text_sha256"), F.xxhash64("text").alias("fingerprint")),
        "text-digests",
    )
    suspects = digests.join(repeated_fingerprints(digests), "fingerprint", "left_semi").select(
        F.col("doc_id").alias("_suspect")
    )
    compared = clean.join(suspects, F.col("doc_id").eqNullSafe(F.col("_suspect")), "left_semi")
    groups = (
        compared.groupBy("text")
        .agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .filter("group_size > 1")
        .select(hex_sha256(F.col("text")).alias("text_sha256"), "keep_id", "group_size")
    )
    grouped = F.col("group_size").isNotNull()
    keep_id = F.when(grouped, F.col("keep_id")).otherwise(F.col("doc_id"))
    return digests.join(groups, "text_sha256", "left").select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.col("doc_id").eqNullSafe(keep_id).alias("kept"),
        "text_sha256",
    )


def deduplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact duplicates among all of ``documents``."""
    return exact_duplicates(table(spark, tables_dir, "documents"))
