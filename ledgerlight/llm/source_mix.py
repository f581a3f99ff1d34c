"""Mixing sources to target weights by Pfair scheduling.

The documents of each source are cut into blocks of equal text volume. Time is a row of
slots, one block each. A source with share w of the slots releases its block i at slot
floor(i / w) and must have it placed before slot ceil((i + 1) / w). Always placing the released
block with the earliest deadline meets every deadline, because the shares add up to one;
so at any slot every source has received its target volume to within less than one block.

Shares are exact fractions and the schedule runs through all blocks, so no rounding adds up
on long inputs. It is computed as a stream, in memory for one block per source; documents
look their slots up.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterable, Iterator, Mapping
from fractions import Fraction
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlight.llm.corpus import free_name, stored, table

BLOCK_CHARS = 65_536
# A smaller share would put its blocks at slots that no longer fit a long.
LEAST_SHARE = 1e-9
SCHEDULE = pa.schema([
    ("source", pa.string()), ("block", pa.int64()), ("slot", pa.int64()),
    ("release", pa.int64()), ("deadline", pa.int64()), ("on_target", pa.bool_()),
])


def schedule(weights: Mapping[str, float], blocks: Mapping[str, int]) -> Iterator[tuple[str, int, int, int, int, bool]]:
    """(source, block, slot, release, deadline, on_target) for each block, earliest deadline first.

    ``blocks`` has the number of blocks per source. The slots of a source that has run out stay
    empty. Sources with no weight, or next to none, follow in equal parts after all others.
    """
    least = LEAST_SHARE * sum(weights.values())
    exact = {name: Fraction(weights[name]) for name in sorted(blocks) if weights[name] > least}
    last = [name for name in blocks if name not in exact]
    whole = math.lcm(*(share.denominator for share in exact.values()))
    shares = {name: int(share * whole) for name, share in exact.items()}
    total = sum(shares.values())
    waiting = [(0, name, 0) for name in shares]  # release, source, block
    ready: list[tuple[int, str, int, int]] = []
    slot, on_target = 0, True
    while waiting or ready:
        if not ready:
            slot = max(slot, waiting[0][0])
        while waiting and waiting[0][0] <= slot:
            release, name, block = heapq.heappop(waiting)
            heapq.heappush(ready, (-(-(block + 1) * total // shares[name]), name, block, release))
        deadline, name, block, release = heapq.heappop(ready)
        yield name, block, slot, release, deadline, on_target
        if block + 1 < blocks[name]:
            heapq.heappush(waiting, ((block + 1) * total // shares[name], name, block + 1))
        else:
            on_target = False
        slot += 1
    if last:
        for name, block, later, release, deadline, even in schedule(dict.fromkeys(last, 1), {name: blocks[name] for name in last}):
            yield name, block, slot + later, slot + release, slot + deadline, even and not exact


def _scheduler(weights: Mapping[str, float], blocks: Mapping[str, int]):
    def rows(_: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batched(schedule(weights, blocks), 10_000):
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*part), SCHEDULE)], schema=SCHEDULE)

    return rows


def _source_blocks(documents: DataFrame, block_chars: int) -> DataFrame:
    """Each document's block within its source, by the volume of text before it.

    A source is first spread over many buckets by a hash of the document id, so that a
    source with most of the rows is summed by many tasks.
    """
    sized = stored(
        documents.select(
            F.col("doc_id").cast("long").alias("doc_id"),
            F.coalesce(F.col("source").cast("string"), F.lit("")).alias("source"),
            F.coalesce(F.length("text"), F.lit(0)).cast("long").alias("chars"),
        ),
        "document-sizes",
    )
    buckets = 1 + int(sized.count() ** 0.5)
    spread = sized.withColumn("_bucket", F.pmod(F.xxhash64("doc_id"), F.lit(buckets)))
    before = Window.partitionBy("source", "_bucket").orderBy("doc_id", "chars").rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy("source").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        spread.groupBy("source", "_bucket")
        .agg(F.sum("chars").alias("_sum"))
        .select("source", "_bucket", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_offset"))
    )
    placed = spread.withColumn("_before", F.coalesce(F.sum("chars").over(before), F.lit(0)))
    position = F.col("_offset") + F.col("_before")
    return placed.join(offsets, ["source", "_bucket"]).select(
        "doc_id", "source", "chars", F.floor(position / block_chars).alias("block"), position.alias("source_position")
    )


def mix_sources(
    documents: DataFrame,
    weights: Mapping[str, float] | None = None,
    damping: float = 0.5,
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """The slot of every document in a mix that follows target weights.

    ``weights`` are relative and name each source; a source left out, and every source if
    there are none, weighs its characters to the power ``damping``, which favours small
    sources. Returns ``doc_id, source, chars, block, source_position, slot, release, deadline,
    on_target``; order by ``slot, source_position``. ``on_target`` is false for slots after
    the first source has run out: no document is left out or repeated, so what remains of the
    other sources follows there in their relative weights.

    A null source counts as the source with an empty name, a null text as empty; repeated rows
    are mixed as often as they occur; no rows give no rows. Other columns are ignored.
    """
    blocks = stored(_source_blocks(documents, block_chars), "source-blocks")
    sizes = blocks.groupBy("source").agg(F.sum("chars").alias("chars"), F.max("block").alias("last")).collect()
    target = {row.source: (weights or {}).get(row.source, max(1, row.chars) ** damping) for row in sizes}
    spark = documents.sparkSession
    # One row per block, made by one task that streams them.
    slots = stored(
        spark.range(0, 1, 1, 1).mapInArrow(
            _scheduler(target, {row.source: row.last + 1 for row in sizes}),
            "source string, block long, slot long, release long, deadline long, on_target boolean",
        ),
        "source-schedule",
    )
    return blocks.join(slots, ["source", "block"]).select(
        "doc_id", "source", "chars", "block", "source_position", "slot", "release", "deadline", "on_target"
    )


def in_mixed_order(documents: DataFrame, weights: Mapping[str, float] | None = None, key: str = "doc_id") -> DataFrame:
    """``documents`` with all rows and columns, sorted over the cluster by their place in the mix.

    Rows are told apart by the whole number in the column ``key``; those that share one, or have none,
    share the first of their places.
    """
    place = free_name(documents, "place")
    places = mix_sources(documents.withColumn("doc_id", F.col(key)), weights).select(
        F.col("doc_id").alias("mixed"), F.struct("slot", "source_position").alias("at")
    )
    first = places.groupBy("mixed").agg(F.min("at").alias(place)).withColumnRenamed("mixed", f"{place}_of")
    placed = documents.join(first, documents[key].eqNullSafe(first[f"{place}_of"]), "left")
    return placed.repartitionByRange(place).sortWithinPartitions(place).select(*documents.columns)


def mix_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mix the sources of all of ``documents``."""
    return mix_sources(table(spark, tables_dir, "documents"))
