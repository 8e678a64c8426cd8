"""The corpus pipeline on small made-up documents with planted cases."""

from __future__ import annotations

import random
import tempfile

import pytest

import corpus_pipeline

# Extra columns have names that the stages also use.
DOCUMENTS = "doc_id bigint, text string, source string, score string, size string, items string, code string, slot string"
WORDS = [f"{a}{b}{c}" for a in "bdfgklmnprst" for b in "aeiou" for c in "lmnrst"]


def prose(rng: random.Random, n: int = 40) -> str:
    return " ".join(rng.choices(WORDS, k=n))


def write_tables(spark, documents, labels, benchmark) -> str:
    folder = tempfile.mkdtemp(prefix="pipeline-")
    rows = [(i, t, "web", None, "s", None, "c", "t") for i, t in documents]
    spark.createDataFrame(rows, DOCUMENTS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id bigint, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(benchmark, "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


@pytest.fixture(scope="module")
def planted():
    rng = random.Random(8)
    clean = {i: prose(rng) for i in range(60)}
    toxic = {i: f"{prose(rng, 20)} grubwort zoxxik {prose(rng, 20)}" for i in range(100, 140)}
    copies = {i: clean[i - 200] for i in range(200, 210)}
    passage = prose(rng, 15)
    leaked = {i: f"{prose(rng)} {passage} {prose(rng)}" for i in range(300, 305)}
    return clean, toxic, copies, leaked, passage


def test_planted_documents_leave_and_clean_ones_stay(spark, planted):
    clean, toxic, copies, leaked, passage = planted
    documents = [*clean.items(), *toxic.items(), *copies.items(), *leaked.items(), (400, None), (401, "")]
    labels = [(i, 0) for i in range(40)] + [(i, 1) for i in range(100, 125)] + [(7, None), (999, 1)]
    folder = write_tables(spark, documents, labels, [("q", passage), (None, None), ("", "")])
    rows = corpus_pipeline.run(spark, folder).collect()
    assert sorted(r.doc_id for r in rows) == sorted(clean)
    assert {r.doc_id: r.text for r in rows} == clean
    assert all(r["size"] == "s" and r["code"] == "c" for r in rows)
    assert len({(r.shard, r.slot) for r in rows}) == len(clean)


def test_stages_keep_the_columns_of_documents(spark, planted):
    clean = planted[0]
    folder = write_tables(spark, clean.items(), [(1, 0)], [])
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, folder).schema.names == docs.columns


def test_an_empty_corpus_stays_empty(spark):
    assert corpus_pipeline.run(spark, write_tables(spark, [], [], [])).count() == 0
