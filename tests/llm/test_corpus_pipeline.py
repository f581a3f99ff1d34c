"""Stages of the corpus pipeline on small stored tables. All texts are made up for the test."""

import random

import corpus_pipeline
from ledgerlight.llm.corpus import stored, stored_place

SCHEMA = "doc_id long, text string, source string"
LONG = " ".join(f"word{n}" for n in range(60))


def test_one_document_of_each_group_stays(spark):
    rows = [
        (1, LONG, "a"), (1, LONG, "a"), (None, LONG, "b"), (2, LONG + " more", "a"), (2, LONG + " more", "a"),
        (3, "other", "a"), (3, "another", "a"), (3, LONG, "a"),
        (None, "no id", "a"), (None, "no id", "a"), (None, "no id either", "a"), (None, None, "a"), (4, "", "a"),
    ]
    documents = stored(spark.createDataFrame(rows, SCHEMA).repartition(3), "documents")
    exact = stored(corpus_pipeline.drop_exact_copies(spark, documents, ""), "exact")
    unlike = [(3, "other"), (3, "another"), (None, "no id"), (None, "no id either"), (4, "")]
    assert sorted(map(str, exact.select("doc_id", "text").collect())) == sorted(
        f"Row(doc_id={n}, text={t!r})" for n, t in [(1, LONG), (2, LONG + " more"), *unlike]
    )
    near = corpus_pipeline.drop_near_copies(spark, exact, "")
    assert sorted(map(str, near.select("doc_id", "text").collect())) == sorted(
        f"Row(doc_id={n}, text={t!r})" for n, t in [(1, LONG), *unlike]
    )


def test_near_copies_without_an_id(spark):
    rows = [(None, LONG, "a"), (None, LONG + " more", "a"), (None, "apart", "a")]
    documents = stored(spark.createDataFrame(rows, SCHEMA), "documents")
    assert corpus_pipeline.drop_near_copies(spark, documents, "").count() == 2


def test_sequences_follow_the_stored_order(spark):
    draw = random.Random(5)
    sizes = [1, 9, 3, 6]  # documents per file
    rows = [
        (100 * file + n, " ".join(str(draw.random()) for _ in range(2100)), f"s{file}") for file, size in enumerate(sizes) for n in range(size)
    ]
    slices = [[row for row in rows if row[2] == f"s{file}"] for file in range(len(sizes))]
    documents = stored(spark.createDataFrame(spark.sparkContext.parallelize(slices, len(sizes)).flatMap(list), SCHEMA), "documents")
    assert len(documents.inputFiles()) == len(sizes)
    begun = corpus_pipeline.pack(spark, documents, "").filter("start = 0").orderBy("sequence_id").collect()
    assert [row.doc_id for row in begun] == [row[0] for row in rows]


def test_every_stage_keeps_columns_with_clashing_names(spark):
    names = ["row", "id", "group", "first", "place", "mixed", "at", "slot", "source_position", "toxicity", "score", "Row_", "_row"]
    rows = [(n if n % 3 else None, f"the quiet {'grumblefax' if n % 2 else 'river'} {n} runs", f"s{n % 2}", *[str(n)] * len(names)) for n in range(60)]
    schema = ", ".join([SCHEMA, *[f"{name} string" for name in names]])
    documents = stored(spark.createDataFrame(rows, schema).repartition(3), "documents")
    labels = [(n, n % 2) for n in range(60) if n % 3]
    tables = spark.conf.get("spark.checkpoint.dir") + f"/labels-{random.random()}"
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{tables}/labels.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stored(stage(spark, documents, tables), name)
        assert kept.columns == documents.columns
        before = {tuple(row) for row in documents.collect()}
        assert {tuple(row) for row in kept.collect()} <= before
        if name != "toxicity":
            assert kept.count() == len(before)
        documents = kept
    assert {row.row for row in documents.collect()} >= {str(n) for n in range(0, 60, 2)}
    assert corpus_pipeline.pack(spark, documents, tables).select("doc_id").distinct().count() > 1


def test_documents_without_an_id_are_mixed(spark):
    rows = [(None, "x" * 65_536, source) for source in ["a"] * 20 + ["b"] * 20]
    documents = stored(spark.createDataFrame(rows, SCHEMA).coalesce(1), "documents")
    order = [row.source for row in stored(corpus_pipeline.mix_to_weights(spark, documents, ""), "mixed").coalesce(1).orderBy(stored_place()).collect()]
    assert all(abs(order[:n].count("a") - n / 2) <= 1 for n in range(41))
