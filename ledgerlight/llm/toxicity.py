"""Toxicity scores for whole documents, learned from labelled ones.

The classifier (see ``subword_model``) is fitted on the driver from a sample of labelled
documents of bounded size, and applied to every document in parallel.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlight.llm.corpus import stored, table, texts
from ledgerlight.llm.subword_model import Scorer, SubwordModel, train

TOXIC_SAMPLE, CLEAN_SAMPLE = 1500, 3000
SAMPLE_CHARS = 20_000_000
TEXTS_AT_ONCE = 200
THRESHOLD = 0.7


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept for testing: a fixed third of the ids."""
    return F.crc32(F.coalesce(doc_id, F.lit(0)).cast("string").cast("binary")) % 3 == 1


def _sample(sizes: DataFrame, label: int, most: int, budget: int) -> list[int]:
    """At most ``most`` ids with ``label`` in the order of their hash, without texts that do not fit ``budget``."""
    fits = F.col("_chars") <= budget
    drawn = sizes.filter(F.col("_label") == label).orderBy(~fits, F.xxhash64("doc_id"), "doc_id").limit(most).collect()
    chosen = []
    for row in drawn:
        if row["_chars"] <= budget:
            budget -= row["_chars"]
            chosen.append(row.doc_id)
    if drawn and not chosen:
        raise ValueError(f"every document labelled {label} is too long to train on: {budget} characters fit")
    return chosen


def fit(
    documents: DataFrame, labels: DataFrame, toxic: int = TOXIC_SAMPLE, clean: int = CLEAN_SAMPLE, chars: int = SAMPLE_CHARS
) -> SubwordModel:
    """Train on at most ``toxic`` and ``clean`` labelled documents that are not held out.

    The sample is drawn by a hash of the id. Whole texts are used. Each class has its part of
    ``chars`` characters; a text that no longer fits is passed over for the next ones. Raises
    ``ValueError`` if that leaves nothing of a class that has labelled documents.
    """
    known = labels.filter(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    known = known.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("toxic").cast("int").alias("_label")).distinct()
    lengths = texts(documents).groupBy("doc_id").agg(F.max(F.length("text")).alias("_chars"))
    sizes = stored(lengths.join(known, "doc_id"), "labelled-sizes")
    chosen = [
        (doc_id, label)
        for label, most in ((1, toxic), (0, clean))
        for doc_id in _sample(sizes, label, most, chars * most // (toxic + clean))
    ]
    sample = F.broadcast(documents.sparkSession.createDataFrame(chosen, "doc_id long, _label int"))  # at most toxic + clean rows
    left = set(chosen)

    def examples() -> Iterator[tuple[str, int]]:
        for row in texts(documents).join(sample, "doc_id").toLocalIterator():
            if (row.doc_id, row["_label"]) in left:  # a repeated row counts once
                left.remove((row.doc_id, row["_label"]))
                yield row.text, row["_label"]

    return train(examples())


def score_documents(documents: DataFrame, model: SubwordModel, text: str = "text", score: str = "score") -> DataFrame:
    """``documents`` with the column ``score`` added: the probability that the text is toxic.

    A null text counts as empty. An empty text gets the score of a passage without words.
    All rows and other columns are kept, a column that already has the name ``score`` is replaced;
    repeated rows score alike.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    schema = documents.drop(score).schema.add(score, "double")

    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(shared.value)
        for whole in batches:
            for begin in range(0, whole.num_rows, TEXTS_AT_ONCE):
                batch = whole.slice(begin, TEXTS_AT_ONCE)
                scores = scorer.score([t or "" for t in batch.column(text).to_pylist()])
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())], [*batch.schema.names, score])

    return documents.drop(score).mapInArrow(task, schema)


def score_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of all of ``documents``, learned from the column ``toxic`` of ``labels``."""
    documents = table(spark, tables_dir, "documents")
    model = fit(documents, table(spark, tables_dir, "labels"))
    return score_documents(texts(documents), model).select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )
