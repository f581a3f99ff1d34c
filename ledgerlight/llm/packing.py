"""Packing documents into training sequences of a fixed number of tokens.

Bounded-space online packing. Each partition streams its documents once and keeps a
fixed number of windows open. A document goes, whole, into the open window that it fills
best. When it fits none and all places are taken, the fullest window is closed. Only
documents longer than a window are cut: into full windows and a rest that is placed like
any document. The windows still open at the end of each partition, at most
``open_windows`` of them, are merged with those of other partitions in a last step.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlight.llm.corpus import stored, table, texts
from ledgerlight.llm.tokens import tokenizer_file, worker_encoder

PIECES = pa.schema([
    ("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64()),
    ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64()), ("closed", pa.bool_()),
])
PIECE_COLUMNS = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, closed boolean"
MERGED_FROM = 1 << 62
WINDOWS_PER_MERGE = 50_000


class OpenWindows:
    """Best-fit placement into a bounded number of open windows.

    ``place`` returns the windows it had to close. A window is the list of its items with
    their offsets; item sizes must not exceed ``capacity``.
    """

    def __init__(self, capacity: int, places: int):
        self.capacity, self.places = capacity, places
        self._free: list[tuple[int, int]] = []
        self._items: dict[int, list] = {}
        self._opened = 0

    def place(self, size: int, item) -> list[list]:
        closed = []
        at = bisect_left(self._free, (size, -1))
        if at < len(self._free):
            free, window = self._free.pop(at)
        else:
            if len(self._free) == self.places:
                closed.append(self._items.pop(self._free.pop(0)[1]))
            free, window = self.capacity, self._opened
            self._opened += 1
            self._items[window] = []
        self._items[window].append((self.capacity - free, item))
        if free == size:
            closed.append(self._items.pop(window))
        else:
            insort(self._free, (free - size, window))
        return closed

    def rest(self) -> list[list]:
        return [self._items[window] for _, window in self._free]


def _packer(tokenizer_json: str, end_id: int, capacity: int, open_windows: int):
    end = np.array([end_id], dtype="<u4").tobytes()

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(tokenizer_json)
        windows = OpenWindows(capacity, open_windows)
        next_id = TaskContext.get().partitionId() << 32
        rows: list[tuple] = []

        def emit(window: list, closed: bool) -> None:
            nonlocal next_id
            rows.extend((*piece, next_id, offset, closed) for offset, piece in window)
            next_id += 1

        def as_batch() -> pa.RecordBatch:
            columns = list(zip(*rows)) if rows else [[] for _ in PIECES]
            rows.clear()
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, PIECES)], schema=PIECES)

        for batch in batches:
            texts_of_batch = (value.as_py() for value in batch.column("text"))
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoder.encode(texts_of_batch)):
                ids += end
                total = len(ids) // 4
                for start in range(0, total, capacity):
                    part = ids[4 * start : 4 * (start + capacity)]
                    piece = (doc_id, start, len(part) // 4, zlib.crc32(part), total)
                    for window in windows.place(len(part) // 4, piece):
                        emit(window, True)
            yield as_batch()
        for window in windows.rest():
            emit(window, False)
        yield as_batch()

    return pack


def _merger(capacity: int):
    """Places whole leftover windows, fullest first, into common ones."""

    def merge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filled = sorted(
            ((size, window) for batch in batches
             for window, size in zip(batch.column("sequence_id").to_pylist(), batch.column("filled").to_pylist())),
            reverse=True,
        )
        windows = OpenWindows(capacity, max(1, len(filled)))
        merged = [done for size, window in filled for done in windows.place(size, window)] + windows.rest()
        first = MERGED_FROM + (TaskContext.get().partitionId() << 32)
        rows = [(window, first + n, shift) for n, items in enumerate(merged) for shift, window in items]
        columns = list(zip(*rows)) if rows else [[], [], []]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["sequence_id", "_merged", "_shift"])

    return merge


def pack_documents(
    documents: DataFrame, tokenizer_json: str, end_id: int, capacity: int = 2048, open_windows: int = 128
) -> DataFrame:
    """One row per piece: which ids of which document lie where in which sequence.

    ``start`` counts the document's ids before the piece, ``offset`` those before it in its
    sequence. A null text counts as empty and is packed as its end id alone; a null
    ``doc_id`` stays null; repeated rows are packed as often as they occur; an empty table
    gives no rows. Columns besides ``doc_id`` and ``text`` are ignored.
    """
    pack = _packer(tokenizer_json, end_id, capacity, open_windows)
    pieces = stored(texts(documents).mapInArrow(pack, PIECE_COLUMNS), "packed-pieces")
    leftovers = pieces.filter(~F.col("closed"))
    windows = leftovers.groupBy("sequence_id").agg(F.sum("length").alias("filled"))
    tasks = 1 + leftovers.select("sequence_id").distinct().count() // WINDOWS_PER_MERGE
    merged = windows.repartition(tasks).mapInArrow(_merger(capacity), "sequence_id long, _merged long, _shift long")
    moved = leftovers.join(merged, "sequence_id").select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens",
        F.col("_merged").alias("sequence_id"), (F.col("offset") + F.col("_shift")).alias("offset"),
    )
    return pieces.filter("closed").drop("closed").unionByName(moved)


def pack_corpus(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack all of ``documents`` into sequences of 2048 tokens."""
    return pack_documents(
        table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json", tokenizer_dir), end_id=1
    )
