"""Shared steps of the vector searches: clean rows, copies of a vector, and meetings of bounded size."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LEFT_ROWS = 4096
RIGHT_ROWS = 8192


def is_finite(vector: str) -> Column:
    """Whether a vector is there and holds neither null nor non-finite components."""
    infinity = F.lit(float("inf"))
    finite = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < infinity), F.lit(False)))
    return F.col(vector).isNotNull() & finite


def one_per_id(rows: DataFrame) -> DataFrame:
    """One row for each ``vec_id``: the least of those that repeat it; rows without one are left out."""
    others = [name for name in rows.columns if name != "vec_id"]
    least = rows.filter(F.col("vec_id").isNotNull()).groupBy("vec_id").agg(F.min(F.struct(*others)).alias("_row"))
    return least.select("vec_id", "_row.*")


def content_key(*columns: str) -> Column:
    """A 128-bit key that only rows with equal values share."""
    return F.concat_ws("-", F.hex(F.xxhash64(*columns)), F.hex(F.xxhash64(F.lit(1), *columns)))


def first_copies(rows: DataFrame, copies: int) -> DataFrame:
    """The ``copies`` rows of smallest ``vec_id`` for each value of ``twin``, numbered in ``copy``.

    Copies of a vector tie in every search, where the smaller id wins. No search for k rows can
    return more than the first k of them, or k + 1 if it leaves out the query's own.
    """
    order = Window.partitionBy("twin").orderBy("vec_id")
    return rows.withColumn("copy", F.row_number().over(order)).filter(F.col("copy") <= copies)


def meet(left: DataFrame, right: DataFrame, group: str, function: Callable, schema: str, few_groups: bool = False) -> DataFrame:
    """``function(left, right)`` over Arrow tables, so that all rows that share ``group`` meet once.

    A task takes about ``LEFT_ROWS`` of one side and ``RIGHT_ROWS`` of the other. Larger groups are
    cut into parts by a hash of ``twin`` and of ``vec_id``; every two parts have a task of their own.
    With ``few_groups``, whose number the caller must have bounded, their sizes are broadcast, so that
    no task ever holds a whole group.
    """

    def cut(rows: DataFrame, size: int, name: str) -> DataFrame:
        return rows.groupBy(group).agg(F.ceil(F.count(F.lit(1)) / size).cast("int").alias(name))

    parts = cut(left, LEFT_ROWS, "_lefts").join(cut(right, RIGHT_ROWS, "_rights"), group)
    parts = F.broadcast(parts) if few_groups else parts

    def placed(rows: DataFrame, own: str, by: str, other: str) -> DataFrame:
        part = F.pmod(F.xxhash64(by), F.col(own)).cast("int").alias(own)
        every = F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(other)
        return rows.join(parts, group).select(*rows.columns, part, every)

    keys = (group, "_lefts", "_rights")
    left, right = placed(left, "_lefts", "twin", "_rights"), placed(right, "_rights", "vec_id", "_lefts")
    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(function, schema)


def matrix(vectors: pa.ChunkedArray, kind: type = np.float64) -> np.ndarray:
    """Vectors as the rows of a matrix, shorter ones padded with zeros."""
    lists = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    if isinstance(lists, pa.ChunkedArray):
        lists = pa.concat_arrays(lists.chunks) if lists.num_chunks else pa.array([], lists.type)
    sizes = np.diff(lists.offsets.to_numpy())
    filled = np.zeros((len(lists), sizes.max(initial=0)), kind)
    filled[np.arange(filled.shape[1]) < sizes[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    return filled


def same_width(*matrices: np.ndarray) -> list[np.ndarray]:
    width = max(m.shape[1] for m in matrices)
    return [np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in matrices]


def best(rows: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores of each row, ties to the smaller id."""
    order = np.lexsort((ids, -scores, rows))
    ranked = rows[order]
    return order[np.arange(len(order)) - np.searchsorted(ranked, ranked) < k]
