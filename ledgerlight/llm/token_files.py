"""Token ids of a corpus as ORC files in document order.

``write_token_files`` sorts documents by id over the cluster, encodes them and writes
one row per document. ORC suits token ids: integer run-length encoding packs each list
in the bits its ids need, stripes are read in parallel, and row indexes and Bloom
filters on ``doc_id`` let a reader of a few documents skip the other stripes.

The corpus is one stream of ids. Each row holds its document's place inside its file
(``file_no``, ``file_start``); ``read_token_files`` adds the length of all files before.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlight.llm.corpus import table, texts
from ledgerlight.llm.tokens import tokenizer_file, worker_encoder
from ledgerlight.session import run_folder

ROWS = "doc_id long, file_no int, file_start long, n_tokens long, ids array<int>"
ORC_OPTIONS = {
    "compression": "zstd",
    "orc.create.index": "true",
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
    "orc.stripe.size": str(64 * 1024 * 1024),
}
FLUSH_BYTES = 16 * 1024 * 1024


def _encoder_task(tokenizer_json: str, end_id: int):
    end = np.array([end_id], dtype="<u4").tobytes()

    def as_batch(file_no: int, doc_ids: list, starts: list, encoded: list[bytes]) -> pa.RecordBatch:
        lengths = np.array([len(ids) // 4 for ids in encoded], dtype=np.int64)
        offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
        values = pa.array(np.frombuffer(b"".join(encoded), dtype="<i4"))
        return pa.RecordBatch.from_arrays(
            [pa.array(doc_ids, pa.int64()), pa.array([file_no] * len(doc_ids), pa.int32()),
             pa.array(starts, pa.int64()), pa.array(lengths), pa.ListArray.from_arrays(pa.array(offsets), values)],
            ["doc_id", "file_no", "file_start", "n_tokens", "ids"],
        )

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(tokenizer_json)
        file_no, position = TaskContext.get().partitionId(), 0
        for batch in batches:
            doc_ids, starts, encoded, size = [], [], [], 0
            texts_of_batch = (value.as_py() for value in batch.column("text"))
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoder.encode(texts_of_batch)):
                ids += end
                doc_ids.append(doc_id)
                starts.append(position)
                encoded.append(ids)
                position += len(ids) // 4
                size += len(ids)
                if size > FLUSH_BYTES:
                    yield as_batch(file_no, doc_ids, starts, encoded)
                    doc_ids, starts, encoded, size = [], [], [], 0
            if doc_ids:
                yield as_batch(file_no, doc_ids, starts, encoded)

    return encode


def write_token_files(documents: DataFrame, folder: str, tokenizer_json: str, end_id: int) -> None:
    """Encode every text, append ``end_id`` and write the ids to the new folder ``folder``.

    Files and their rows ascend by ``doc_id``. A null text counts as empty and yields
    only the end id; a null ``doc_id`` sorts first; repeated rows are written as often as
    they occur; an empty table gives files without rows. Other columns are ignored.
    """
    in_order = texts(documents).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    rows = in_order.mapInArrow(_encoder_task(tokenizer_json, end_id), ROWS)
    rows.write.options(**ORC_OPTIONS).orc(folder)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the token files with ``start``, the number of ids of all documents before.

    A filter on ``doc_id`` reaches the files, where it skips stripes.
    """
    rows = spark.read.schema(ROWS).orc(folder)
    lengths = rows.groupBy("file_no").agg(F.sum("n_tokens").alias("_length"))
    before = Window.orderBy("file_no").rowsBetween(Window.unboundedPreceding, -1)
    bases = lengths.select("file_no", F.coalesce(F.sum("_length").over(before), F.lit(0)).alias("_base"))
    # One row per file.
    return rows.join(F.broadcast(bases), "file_no").select(
        "doc_id", (F.col("_base") + F.col("file_start")).alias("start"), "n_tokens", "ids"
    )


def _checksums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column("ids")
        offsets = ids.offsets.to_numpy()
        values = np.ascontiguousarray(ids.values.to_numpy(zero_copy_only=False), dtype="<i4")
        sums = [zlib.crc32(values[a:b]) for a, b in zip(offsets[:-1], offsets[1:])]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("start"), batch.column("n_tokens"), pa.array(sums, pa.int64())],
            ["doc_id", "start", "n_tokens", "ids_crc32"],
        )


def token_index(token_rows: DataFrame) -> DataFrame:
    """Place, length and checksum of each document's ids, from rows of ``read_token_files``."""
    return token_rows.mapInArrow(_checksums, "doc_id long, start long, n_tokens long, ids_crc32 long")


def encode_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the token files of ``documents`` and index what they hold."""
    folder = run_folder(spark, "token-files")
    tokenizer = tokenizer_file("word_bpe_49k.json", tokenizer_dir)
    write_token_files(table(spark, tables_dir, "documents"), folder, tokenizer, end_id=2)
    return token_index(read_token_files(spark, folder))
