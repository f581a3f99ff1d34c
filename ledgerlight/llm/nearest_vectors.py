"""Approximate nearest neighbours by inner product, with adaptive scans of inverted lists.

1. Every vector gets one more component that brings all to the same length, and every query is
   scaled to that length. The largest inner product is then the smallest distance.
2. Centres fitted on a bounded sample divide all vectors into lists. How many lists a query
   visits is measured on the same sample, against a full search of it.
3. Vectors are rotated at random, which spreads a distance evenly over the components. A list is
   scanned in blocks of components. After each block, a candidate is given up if its partial
   distance would be too unlikely for one that belongs to the nearest.
4. Scores of the remaining candidates are computed from the original vectors.

The nearest list is scanned first and gives the limit that the other lists are scanned with.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlight.llm.corpus import stored, table
from ledgerlight.llm.vectors import best, content_key, first_copies, is_finite, matrix, meet, one_per_id, same_width
from ledgerlight.operators.joins import balanced_left_join

SAMPLE = 40_000
SAMPLE_PER_LIST = 80
TRIALS = 400
RECALL = 0.96  # recall on the sample that fixes the number of lists to visit
COMPONENTS = 16  # components per block of a scan
CAUTION = 2.1  # standard deviations that a partial distance may lie above its expected share
SLICE = 2048
SLACK = 1e-5  # allowance for rounding in squared distances
FOUND = "twin string, vec_id long, score double"


@dataclass
class Index:
    """Centres of the lists, in the space with one more component, and what goes with them.

    ``turn`` is the random rotation, ``length`` that of the longest vector, ``visits`` the number of
    lists that a query visits.
    """

    centres: np.ndarray
    turn: np.ndarray
    length: float
    visits: int

    def lengthened(self, vectors: np.ndarray) -> np.ndarray:
        """Vectors in units of the longest, brought to length 1 by a last component."""
        vectors = _padded(vectors, len(self.turn) - 1) / self.length
        return np.column_stack([vectors, np.sqrt(np.maximum(0, 1 - (vectors**2).sum(axis=1)))])

    def scaled(self, queries: np.ndarray) -> np.ndarray:
        """Queries brought to length 1."""
        queries = _padded(queries, len(self.turn))
        return queries / np.sqrt((queries**2).sum(axis=1, keepdims=True))

    def nearest_lists(self, points: np.ndarray, count: int) -> np.ndarray:
        """The ``count`` nearest centres of each point, nearest first."""
        half = (self.centres**2).sum(axis=1) / 2
        parts = np.array_split(points, 1 + len(points) // SLICE)
        return np.concatenate([np.argsort(half - part @ self.centres.T, axis=1, kind="stable")[:, :count] for part in parts])


def _padded(vectors: np.ndarray, width: int) -> np.ndarray:
    return np.pad(vectors, ((0, 0), (0, width - vectors.shape[1])))


def _centres(points: np.ndarray, lists: int, rounds: int = 8) -> np.ndarray:
    centres = points[np.random.default_rng(7).permutation(len(points))[:lists]]
    for _ in range(rounds):
        half = (centres**2).sum(axis=1) / 2
        own = np.concatenate([(part @ centres.T - half).argmax(axis=1) for part in np.array_split(points, 1 + len(points) // SLICE)])
        sums = np.zeros_like(centres)
        np.add.at(sums, own, points)
        members = np.bincount(own, minlength=len(centres))[:, None]
        centres = np.where(members > 0, sums / np.maximum(members, 1), centres)
    return centres


def fit_index(sample: np.ndarray, length: float, width: int, total: int, k: int) -> Index:
    """An index for ``total`` vectors of up to ``width`` components and ``length``, fitted on a sample."""
    turn, _ = np.linalg.qr(np.random.default_rng(11).normal(size=(width + 1, width + 1)))
    index = Index(np.zeros((1, width + 1)), turn, length, 1)
    if not len(sample):
        return index
    points = index.lengthened(sample)
    lists = max(1, min(int(np.sqrt(total)), len(points) // SAMPLE_PER_LIST))
    index.centres = _centres(points, lists)
    trials = np.random.default_rng(13).permutation(len(points))[:TRIALS]
    own = index.nearest_lists(points, 1)[:, 0]
    queries = index.scaled(sample[trials])
    # The best match of a trial is itself, or a copy in the same list.
    nearest = np.stack([np.argsort(-(points @ query))[1 : k + 1] for query in queries])
    place = np.argsort(index.nearest_lists(queries, lists), axis=1)
    needed = np.sort(np.take_along_axis(place, own[nearest], axis=1).ravel()) + 1
    index.visits = int(needed[min(len(needed) - 1, int(np.ceil(RECALL * len(needed))))]) if len(needed) else lists
    return index


def scan(
    queries: np.ndarray, limits: np.ndarray, points: np.ndarray, k: int, caution: float = CAUTION
) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query, point) that may be among the k smallest distances of their query.

    ``limits`` holds a squared distance for each query that the k nearest do not exceed, or infinity.
    Both sides have length 1 and are rotated alike.
    """
    width, limits = points.shape[1], limits.copy()
    found = [(np.array([], np.int64), np.array([], np.int64))]
    for begin in range(0, len(points), SLICE):
        part = points[begin : begin + SLICE]
        rows = columns = None  # pairs still in question, once they are few
        distance = np.zeros((len(queries), len(part)), np.float32)
        for first in range(0, width, COMPONENTS):
            last = min(first + COMPONENTS, width)
            a, b = queries[:, first:last], part[:, first:last]
            seen = last / width
            chance = 1 if last == width else (1 + caution / np.sqrt(last)) ** 2
            allowed = limits * seen * chance + SLACK
            if rows is None:
                distance += (a**2).sum(axis=1)[:, None] + (b**2).sum(axis=1) - 2 * (a @ b.T)
                if last == width and len(part) > k:
                    kth = np.partition(distance, k - 1, axis=1)[:, k - 1]
                    limits = np.minimum(limits, kth)
                    allowed = limits + SLACK
                open_pairs = distance <= allowed[:, None]
                if last == width or open_pairs.mean() < 0.1:
                    rows, columns = np.nonzero(open_pairs)
                    distance = distance[rows, columns]
            else:
                distance = distance + ((a[rows] - b[columns]) ** 2).sum(axis=1)
                kept = distance <= allowed[rows]
                rows, columns, distance = rows[kept], columns[kept], distance[kept]
        found.append((rows, columns + begin))
    return tuple(np.concatenate(parts) for parts in zip(*found))


def _scan_list(index: Index, k: int):
    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        if not left.num_rows or not right.num_rows:
            return pa.table({"twin": pa.array([], pa.string()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        queries, vectors = same_width(matrix(left.column("query")), matrix(right.column("vector")))
        turned = (index.lengthened(vectors) @ index.turn).astype(np.float32)
        directions = (index.scaled(queries) @ index.turn).astype(np.float32)
        ids, floors = right.column("vec_id").to_numpy(), left.column("floor").to_numpy()
        lengths = np.sqrt((queries**2).sum(axis=1))
        limits = (2 - 2 * floors / lengths / index.length).astype(np.float32)
        results = []
        for begin in range(0, len(queries), 512):
            part = slice(begin, begin + 512)
            rows, columns = scan(directions[part], limits[part], turned, k)
            rows = rows + begin
            scores = np.concatenate(
                [(queries[r] * vectors[c]).sum(axis=1) for r, c in zip(*(np.array_split(x, 1 + len(rows) // 50_000) for x in (rows, columns)))]
            )
            chosen = best(rows, ids[columns], scores, k)
            results.append((rows[chosen], ids[columns[chosen]], scores[chosen]))
        rows, found, scores = (np.concatenate(parts) for parts in zip(*results))
        return pa.table({"twin": left.column("twin").take(pa.array(rows)), "vec_id": found, "score": scores})

    return search


def _with_lists(index: Index, column: str, count: int):
    """Each row with the lists of its vector: the nearest for a vector, ``count`` for a query."""

    def assign(batches):
        for batch in batches:
            vectors = matrix(batch.column(column))
            points = index.scaled(vectors) if column == "query" else index.lengthened(vectors)
            lists = index.nearest_lists(points, count).tolist()
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(lists, pa.list_(pa.int32()))], [*batch.schema.names, "lists"])

    return assign


def _sampled_index(vectors: DataFrame, k: int) -> Index:
    lengths = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x))
    total, length, width = vectors.agg(F.count(F.lit(1)), F.max(lengths), F.max(F.size("vector"))).first()
    drawn = F.pmod(F.xxhash64("vec_id", F.lit(3)), F.lit(1 << 30)) < int(min(1, SAMPLE / max(total, 1)) * (1 << 30))
    sample = matrix(vectors.filter(drawn).select("vector").toArrow().column("vector"))
    return fit_index(_padded(sample, width or 0), length or 1.0, width or 0, total, k)


def nearest_vectors(embeddings: DataFrame, is_query: Column, k: int) -> DataFrame:
    """``query_id, rank, vec_id, score``: about the ``k`` nearest other vectors of each query vector.

    ``embeddings`` has ``vec_id`` and ``embedding``; ``is_query`` picks queries by ``vec_id``. Nearness is
    the inner product, in double precision, ties to the smaller ``vec_id``. Vectors that are null, zero,
    or hold a null or non-finite component take no part, nor do rows without ``vec_id``; repeated rows
    count once; shorter vectors count as padded with zeros; other columns are ignored. Fewer vectors
    give fewer rows, an empty table none.

    The index is fitted on about ``SAMPLE`` vectors drawn by a hash of their id; every vector is
    indexed. Copies of a vector are searched for and searched through once.
    """
    rows = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").alias("vector"))
    usable = rows.filter(is_finite("vector") & F.exists("vector", lambda x: x != 0))
    keyed = stored(one_per_id(usable).withColumn("twin", content_key("vector")), "vectors")
    vectors = first_copies(keyed, k + 1)
    index = _sampled_index(keyed, k)
    lists = "vec_id long, twin string, vector array<double>, lists array<int>"
    listed = vectors.select("vec_id", "twin", F.col("vector").cast("array<double>").alias("vector"))
    listed = stored(listed.mapInArrow(_with_lists(index, "vector", 1), lists).withColumn("list", F.explode("lists")).drop("lists"), "listed-vectors")
    asked = keyed.filter(is_query).select("vec_id", "twin")
    queries = keyed.join(asked.groupBy("twin").agg(F.min("vec_id").alias("vec_id")), ["vec_id", "twin"])
    queries = queries.select("twin", F.col("vector").cast("array<double>").alias("query"))
    queries = stored(queries.mapInArrow(_with_lists(index, "query", index.visits), "twin string, query array<double>, lists array<int>"), "queries")

    first = queries.select("twin", "query", F.lit(float("-inf")).alias("floor"), F.col("lists")[0].alias("list"))
    # There are at most SAMPLE / SAMPLE_PER_LIST lists.
    nearest = stored(meet(first, listed, "list", _scan_list(index, k + 1), FOUND, few_groups=True), "nearest-lists")
    floors = nearest.groupBy("twin").agg(F.count(F.lit(1)).alias("_n"), F.min("score").alias("floor"))
    floor = F.when(F.col("_n") > k, F.col("floor")).otherwise(float("-inf")).alias("floor")
    others = F.explode(F.slice("lists", F.lit(2), F.size("lists"))).alias("list")
    later = queries.join(floors, "twin", "left").select("twin", "query", floor, others)
    found = nearest.unionByName(meet(later, listed, "list", _scan_list(index, k + 1), FOUND, few_groups=True))

    order = [F.desc("score"), F.col("vec_id")]
    found = found.withColumn("_rank", F.row_number().over(Window.partitionBy("twin").orderBy(*order))).filter(F.col("_rank") <= k + 1)
    answered = balanced_left_join(asked.withColumnRenamed("vec_id", "query_id"), found, "twin", "query_id")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(*order))
    return answered.filter(F.col("vec_id") != F.col("query_id")).withColumn("rank", rank).filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


def search_nearest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest of every twentieth vector among all of ``embeddings``."""
    return nearest_vectors(table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0, k=20)
