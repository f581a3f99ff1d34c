"""Exact top-k search by inner product, with vectors bucketed by length.

A score is at most the product of two lengths, so long vectors are searched first and give
each query a floor, its k-th best score so far. In a later bucket the floor, divided by the
length of the query and of the bucket's longest vector, is the cosine that a vector must
reach. For each query and bucket, that local threshold decides:

* above 1: the whole bucket is skipped;
* high: a vector must also agree with the query in the query's largest coordinate, which
  bounds that coordinate to a narrow range;
* low: only vectors too short to reach the floor are skipped.

Products of the vectors that remain are computed in full, so the result is exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlight.llm.corpus import stored, table
from ledgerlight.llm.vectors import one_per_id

QUERIES_PER_BLOCK = 2048
VECTORS_PER_GROUP = 20_000
BUCKET = 1000
COORDINATE_FROM = 0.7
FOUND = "query_id long, vec_id long, score long"
SLACK = 1e-9  # relative allowance for rounding in bounds


def best(rows: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """The k highest scores of each row, ties to the smaller id."""
    order = np.lexsort((ids, -scores, rows))
    rows, ids, scores = rows[order], ids[order], scores[order]
    keep = np.arange(len(rows)) - np.searchsorted(rows, rows) < k
    return rows[keep], ids[keep], scores[keep]


def _coordinate_candidates(query: np.ndarray, directions: np.ndarray, cosine: float) -> np.ndarray:
    """Which unit vectors can reach ``cosine`` with the unit ``query``, by its largest coordinate."""
    focus = int(np.argmax(np.abs(query)))
    own = abs(query[focus])
    spread = np.sqrt((1 - cosine**2) * max(0.0, 1 - own**2))
    upper = 1.0 if own >= cosine else cosine * own + spread
    along = np.sign(query[focus]) * directions[:, focus]
    return np.flatnonzero((along >= cosine * own - spread - SLACK) & (along <= upper + SLACK))


def search_group(
    query_ids: np.ndarray, queries: np.ndarray, floors: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    """Rows (query id, vector id, score) that hold the k best of ``vectors`` for each query.

    Vectors that score below a query's floor may be missing.
    """
    exact = np.abs(queries).max(initial=0) * np.abs(vectors).max(initial=0) * max(1, vectors.shape[1]) < 2**53
    kind = np.float64 if exact else np.int64
    lengths = np.sqrt((vectors.astype(np.float64) ** 2).sum(axis=1))
    order = np.argsort(-lengths, kind="stable")
    ids, vectors, lengths = ids[order], vectors[order].astype(kind), lengths[order]
    query_lengths = np.sqrt((queries.astype(np.float64) ** 2).sum(axis=1))
    queries, floors = queries.astype(kind), floors.astype(np.float64).copy()
    rows, found, scores = np.array([], np.int64), np.array([], np.int64), np.array([], kind)
    for begin in range(0, len(ids), BUCKET):
        bucket, size, own = slice(begin, begin + BUCKET), lengths[begin : begin + BUCKET], ids[begin : begin + BUCKET]
        reach = query_lengths * size[0]
        cosine = np.where(reach > 0, floors / np.maximum(reach, 1e-300), np.where(floors > 0, 2.0, -1.0))
        new = []
        by_length = np.flatnonzero(cosine < COORDINATE_FROM)
        if len(by_length):
            # With a floor of at most 0 no length excludes a vector.
            needed = np.where(floors[by_length] > 0, floors[by_length] / np.maximum(query_lengths[by_length], 1e-300), 0)
            longest = np.searchsorted(-size, -needed.min() * (1 - SLACK), side="right")
            products = queries[by_length] @ vectors[bucket][:longest].T
            at, column = np.nonzero(products >= floors[by_length, None])
            new.append((by_length[at], own[column], products[at, column]))
        directions = vectors[bucket] / np.maximum(size, 1e-300)[:, None]
        for row in np.flatnonzero((cosine >= COORDINATE_FROM) & (cosine <= 1 + SLACK)):
            near = _coordinate_candidates(queries[row] / query_lengths[row], directions, min(1.0, cosine[row]))
            products = vectors[bucket][near] @ queries[row]
            high = products >= floors[row]
            new.append((np.full(high.sum(), row), own[near[high]], products[high]))
        rows, found, scores = (np.concatenate(parts) for parts in zip((rows, found, scores), *new))
        other = found != query_ids[rows]
        rows, found, scores = best(rows[other], found[other], scores[other], k)
        full = np.flatnonzero(np.bincount(rows, minlength=len(floors)) == k)
        floors[full] = np.maximum(floors[full], scores[np.searchsorted(rows, full, side="right") - 1])
    return query_ids[rows], found, scores.astype(np.int64)


def _matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    lists = vectors.to_pylist()
    matrix = np.zeros((len(lists), max(map(len, lists), default=0)), np.int64)
    for row, values in zip(matrix, lists):
        row[: len(values)] = values
    return matrix


def _search(k: int):
    def search(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        columns = [np.array([], np.int64)] * 3
        if queries.num_rows and vectors.num_rows:
            left, right = _matrix(queries.column("query")), _matrix(vectors.column("vector"))
            width = max(left.shape[1], right.shape[1])
            left, right = (np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (left, right))
            query_ids, ids = queries.column("query_id").to_numpy(), vectors.column("vec_id").to_numpy()
            columns = search_group(query_ids, left, queries.column("floor").to_numpy(), ids, right, k)
        return pa.table(dict(zip(("query_id", "vec_id", "score"), (pa.array(c, pa.int64()) for c in columns))))

    return search


def integer_vectors(embeddings: DataFrame) -> DataFrame:
    """``vec_id`` and ``vector``: each component x as floor(256 x).

    Vectors that are null or hold a null or non-finite component are left out.
    """
    infinity = F.lit(float("inf"))
    finite = F.forall("embedding", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < infinity), F.lit(False)))
    return embeddings.filter(F.col("embedding").isNotNull() & finite).select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)).alias("vector"),
    )


def top_products(vectors: DataFrame, is_query: Column, k: int) -> DataFrame:
    """The ``k`` highest inner products of each query vector with all other vectors.

    ``vectors`` has ``vec_id`` and the integer array ``vector``; shorter vectors count as
    padded with zeros. Returns ``query_id, rank, vec_id, score``, ties to the smaller
    ``vec_id``, fewer rows if there are fewer vectors, none for an empty table. Repeated rows
    count once, and rows without ``vec_id`` take no part. Groups are cut from the order by length,
    so equal vectors spread over groups like any others.
    """
    vectors = one_per_id(vectors.select("vec_id", "vector"))
    length = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    groups = 1 + vectors.count() // VECTORS_PER_GROUP
    by_length = vectors.withColumn("_length", length).repartitionByRange(groups, F.desc("_length"), "vec_id")
    grouped = stored(by_length.select("vec_id", "vector", F.spark_partition_id().alias("_group")), "vectors-by-length")
    last_group = grouped.agg(F.max("_group")).first()[0] or 0
    queries = grouped.filter(is_query).select(F.col("vec_id").alias("query_id"), F.col("vector").alias("query"))
    blocks = 1 + queries.count() // QUERIES_PER_BLOCK
    queries = queries.withColumn("_block", F.pmod(F.xxhash64("query_id"), F.lit(blocks)).cast("int"))

    def search(queries: DataFrame, first: int, last: int) -> DataFrame:
        """Every block of queries with every group from ``first`` to ``last``."""
        left = queries.withColumn("_group", F.explode(F.sequence(F.lit(first), F.lit(last))))
        right = grouped.filter(F.col("_group").between(first, last)).withColumn(
            "_block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
        )
        keys = ("_block", "_group")
        return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(_search(k), FOUND)

    no_floor = F.lit(float("-inf"))
    found = search(queries.withColumn("floor", no_floor), 0, 0)
    if last_group:
        found = stored(found, "longest-vectors")
        floors = found.groupBy("query_id").agg(F.when(F.count("score") == k, F.min("score")).alias("floor"))
        informed = queries.join(floors, "query_id", "left").withColumn("floor", F.coalesce(F.col("floor").cast("double"), no_floor))
        found = found.unionByName(search(informed, 1, last_group))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


def search_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 5 best matches of every fiftieth vector among all of ``embeddings``."""
    vectors = integer_vectors(table(spark, tables_dir, "embeddings"))
    return top_products(vectors, F.col("vec_id") % 50 == 0, k=5)
