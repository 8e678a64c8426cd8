"""The operators applied to a folder of tables, one function per job.

Each function takes (spark, data_dir), where data_dir holds the tables as
``<name>.parquet``, and works on every row and the whole text of its table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.llm import (
    decontamination,
    divergence,
    extraction,
    jaccard,
    language,
    mixing,
    neighbours,
    repeats,
    scoring,
    sharding,
    simhash,
    toxicity,
)
from playmart.sources.storage import shared_dir


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    shared_dir(spark)  # checkpoints go to the cluster's shared folder
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of all sources takes from each document."""
    docs = _table(spark, data_dir, "documents")
    narrow = docs.select("doc_id", "source", F.col("text"))
    mixed = mixing.mix_sources(narrow, mixing.word_count(F.col("text")), ["doc_id"])
    return mixed.select("doc_id", "size", "source_size", "target", "taken")


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of each document in a repeatable shuffle over 24 shards."""
    docs = _table(spark, data_dir, "documents")
    data = F.coalesce(F.encode("text", "UTF-8"), F.lit(b""))
    narrow = docs.select(
        "doc_id",
        (F.length(data) + F.lit(8)).cast("bigint").alias("size"),
        F.crc32(data).alias("text_crc32"),
    )
    placed = sharding.assign_shards(narrow, ["doc_id", "text_crc32"])
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def find_benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document that lie in passages of the benchmark."""
    docs = _table(spark, data_dir, "documents")
    benchmark = _table(spark, data_dir, "benchmark")
    found = decontamination.find_benchmark_words(docs, benchmark, keep=["doc_id"])
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def group_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint of each document and the group of near copies it is in."""
    docs = _table(spark, data_dir, "documents")
    fingerprints = simhash.with_fingerprint(docs, keep=["doc_id"]).checkpoint()
    grouped = simhash.near_duplicates(fingerprints)
    digits = F.lower(F.lpad(F.hex("code"), 16, "0"))
    return grouped.select("doc_id", digits.alias("fingerprint"), "component_id")


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of each document, learned from labels outside the held-out fold."""
    docs = _table(spark, data_dir, "documents")
    labels = _table(spark, data_dir, "labels")
    model = toxicity.train(docs, labels.where(toxicity.fold("doc_id") != 0))
    scored = toxicity.with_score(docs, model, keep=["doc_id"])
    return scored.select(
        "doc_id",
        (toxicity.fold("doc_id") == 0).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def extract_page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article of each web page as plain text."""
    pages = _table(spark, data_dir, "pages")
    texts = extraction.with_main_text(pages, extraction.train(spark), keep=["page_id", "url"])
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))


def find_similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten nearest vectors of every hundredth embedding."""
    vectors = neighbours.usable(_table(spark, data_dir, "embeddings"), "vec_id", "embedding")
    return neighbours.nearest(vectors, vectors.where("id % 100 = 0"))


def score_language_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of each document under a bigram model of the training fold."""
    docs = _table(spark, data_dir, "documents")
    held_out = toxicity.fold("doc_id") == 1
    scored = scoring.score_texts(docs, ~held_out, keep=["doc_id"])
    return scored.withColumn("held_out", held_out)


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without passages of 200 bytes that occur elsewhere."""
    docs = _table(spark, data_dir, "documents")
    done = repeats.remove_repeats(docs, keep=["doc_id"])
    removed = F.aggregate(
        "removed", F.lit(0).cast("bigint"), lambda total, s: total + s["past"] - s["first"]
    )
    return done.select(
        "doc_id",
        "n_bytes",
        removed.alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def identify_page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of each web page from its text, its markup and its host."""
    languages, slots = language.train(_table(spark, data_dir, "documents"))
    return language.identify(_table(spark, data_dir, "pages"), languages, slots)


def group_by_shared_ngrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85% of their four-word runs."""
    return jaccard.similar_groups(_table(spark, data_dir, "documents"), size=4, percent=85)


def audit_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distances between the sources of each language and the terms that mark each source."""
    return divergence.source_divergence(_table(spark, data_dir, "documents"))
