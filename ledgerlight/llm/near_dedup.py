"""Near duplicates: documents whose sets of five-word shingles have a similarity of 0.75 or more.

1. Each text is reduced to the keys of its MinHash bands. Texts with equal shingle sets form
   one class, and one document per class goes on.
2. Documents that share a band key are candidates. Each is joined only to the first document
   of its bucket, never to all; the connected parts of that graph are cells, outside of which
   a document can have no link.
3. The shingle sets of a cell meet in one task. Signatures are compared in batches; pairs
   whose posterior probability of reaching the threshold falls under one in a million are
   dropped, the others confirmed on the full sets. Pairs already connected are skipped.
4. A cell too large for one task is cut into blocks that share some pivot documents, through
   which the parts of a dense group find together. Only documents that are still apart from
   the cell's main component are then compared with all of its blocks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlight.llm import shingle_sketch as sketch
from ledgerlight.llm.components import connected_components
from ledgerlight.llm.corpus import stored, table, texts

BLOCK_DOCUMENTS = 1500
PIVOTS = 150
GROUP = ["cell", "chunk", "block"]


def _band_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, names, keys = [], [], []
        for text in batch.column("text"):
            shingles = sketch.shingle_set(text.as_py())
            sizes.append(len(shingles))
            names.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest())
            keys.append(sketch.band_keys(sketch.signature(shingles)) if len(shingles) else np.array([], np.int64))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(names, pa.binary()),
             pa.array(keys, pa.list_(pa.int64()))],
            ["doc_id", "n_shingles", "set_id", "bands"],
        )


def _with_sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for begin in range(0, batch.num_rows, 500):
            part = batch.slice(begin, 500)
            sets = [sketch.shingle_set(text.as_py()) for text in part.column("text")]
            signatures = [sketch.signature(s).astype("<u2").tobytes() for s in sets]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array([s.tobytes() for s in sets], pa.binary()), pa.array(signatures, pa.binary())],
                ["doc_id", "shingles", "signature"],
            )


def _link_cell(documents: pa.Table) -> pa.Table:
    ids = documents.column("doc_id").to_numpy()
    _, first = np.unique(ids, return_index=True)
    chosen = documents.take(pa.array(first))
    ids, known = ids[first], chosen.column("known").to_numpy()
    sets = [np.frombuffer(s.as_py(), np.uint64) for s in chosen.column("shingles")]
    signatures = np.stack([np.frombuffer(s.as_py(), "<u2") for s in chosen.column("signature")])
    found = np.array(list(sketch.links(sets, signatures, known)), dtype=np.int64).reshape(-1, 2)
    return pa.table({"a": ids[found[:, 0]], "b": ids[found[:, 1]]})


def _cells(representatives: DataFrame) -> DataFrame:
    """``doc_id, cell, members`` for every document that shares a band key with another."""
    rows = representatives.select("doc_id", F.explode("bands").alias("band"))
    buckets = rows.groupBy("band").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    stars = rows.join(buckets.filter("first < last"), "band").filter(F.col("doc_id") > F.col("first"))
    cells = connected_components(stars.select(F.col("first").alias("a"), F.col("doc_id").alias("b")).distinct())
    sizes = cells.groupBy("component").agg(F.count(F.lit(1)).alias("members"))
    return cells.join(sizes, "component").select(F.col("node").alias("doc_id"), F.col("component").alias("cell"), "members")


def _exact_links(clean: DataFrame, cells: DataFrame) -> DataFrame:
    """Confirmed links ``a, b`` that connect all documents that links connect."""
    sets = stored(
        clean.join(cells.select("doc_id"), "doc_id", "left_semi").mapInArrow(
            _with_sets, "doc_id long, shingles binary, signature binary"
        ),
        "shingle-sets",
    )
    blocks = F.ceil(F.col("members") / BLOCK_DOCUMENTS).cast("int")
    drawn = F.xxhash64("doc_id")
    pivot = F.pmod(drawn, F.col("members")) < PIVOTS
    placed = stored(
        cells.withColumn("_blocks", blocks).withColumn("_own", F.pmod(F.xxhash64("doc_id", F.lit(1)), F.col("_blocks")).cast("int")),
        "cell-blocks",
    )
    all_blocks = F.sequence(F.lit(0), F.col("_blocks") - 1)
    first = placed.select(
        "doc_id", "cell", F.lit(0).alias("chunk"), F.explode(F.when(pivot, all_blocks).otherwise(F.array("_own"))).alias("block"),
        F.col("doc_id").alias("known"),
    )

    def link(placement: DataFrame) -> DataFrame:
        return sets.join(placement, "doc_id").groupBy(*GROUP).applyInArrow(_link_cell, "a long, b long")

    found = stored(link(first), "links")
    large = placed.filter("_blocks > 1")
    if large.isEmpty():
        return found
    parts = connected_components(found).select(F.col("node").alias("doc_id"), F.col("component").alias("_part"))
    large = stored(large.join(parts, "doc_id", "left").withColumn("known", F.coalesce("_part", "doc_id")).drop("_part"), "large-cells")
    main = large.groupBy("cell", "known").count().groupBy("cell").agg(F.max_by("known", "count").alias("_main"))
    apart = large.join(main, "cell").filter(F.col("known") != F.col("_main")).drop("_main")
    chunks = apart.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / BLOCK_DOCUMENTS).cast("int").alias("_chunks"))
    everyone = large.join(chunks, "cell").select(
        "doc_id", "cell", F.explode(F.sequence(F.lit(0), F.col("_chunks") - 1)).alias("chunk"), F.col("_own").alias("block"), "known"
    )
    still_apart = apart.join(chunks, "cell").select(
        "doc_id", "cell", F.pmod(F.xxhash64("doc_id", F.lit(2)), F.col("_chunks")).cast("int").alias("chunk"),
        F.explode(all_blocks).alias("block"), "known",
    )
    return found.unionByName(link(everyone.unionByName(still_apart)))


def near_duplicates(documents: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every document.

    A component holds the documents that links connect; the smallest ``doc_id`` names it and
    is kept. A text of fewer than five words is one shingle. A null or empty text has none and
    is linked with nothing, as is a row with a null ``doc_id``. Repeated rows are one document
    and share its result; no rows give no rows. Other columns are ignored.
    """
    clean = texts(documents)
    bands = stored(clean.mapInArrow(_band_rows, "doc_id long, n_shingles long, set_id binary, bands array<long>"), "bands")
    usable = bands.filter((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull())
    classes = stored(usable.groupBy("set_id").agg(F.min("doc_id").alias("_class")), "shingle-classes")
    representatives = usable.join(classes.select(F.col("_class").alias("doc_id")), "doc_id", "left_semi")
    cells = stored(_cells(representatives), "cells")
    components = connected_components(_exact_links(clean, cells))
    named = classes.join(components.withColumnRenamed("node", "_class"), "_class", "left").select(
        "set_id", F.coalesce("component", "_class").alias("_component")
    )
    # An empty set is no class of its own: its documents stay apart.
    component = F.when(F.col("n_shingles") > 0, F.coalesce("_component", "doc_id")).otherwise(F.col("doc_id"))
    return bands.join(named, "set_id", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept")
    )


def link_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near duplicates among all of ``documents``."""
    return near_duplicates(table(spark, tables_dir, "documents"))
