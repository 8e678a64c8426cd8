"""Turn a table of raw documents into shuffled shards of a clean training mix.

Each stage takes (spark, docs, data_dir) and returns a DataFrame; ``data_dir``
holds the tables that a stage needs besides the documents.  ``run`` applies the
stages in order and writes what each returns before the next one reads it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from playmart.llm import decontamination, mixing, sharding, simhash, toxicity
from playmart.sources.storage import fresh_dir, shared_dir


def _apart(docs: DataFrame, work: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Apply ``work`` while columns it does not know have names that clash with none of its own."""
    known = ("doc_id", "text", "source")
    names = {c: c if c in known else f"_other_{i}" for i, c in enumerate(docs.columns)}
    return work(docs.withColumnsRenamed(names)).withColumnsRenamed({v: k for k, v in names.items()})


def remove_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that a classifier trained on the labelled ones finds toxic."""
    model = toxicity.train(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return _apart(docs, lambda d: toxicity.with_score(d, model).where("score < 0.5").drop("score"))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group whose fingerprints differ in few bits."""
    shared_dir(spark)
    return _apart(docs, simhash.without_near_duplicates)


def remove_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a passage of the benchmark."""
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")

    def clean(d: DataFrame) -> DataFrame:
        found = decontamination.find_benchmark_words(d, benchmark)
        return found.where("n_hit = 0").select(*d.columns)

    return _apart(docs, clean)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take documents by source until each source has its share, repeating small sources."""
    shared_dir(spark)

    def mixed(d: DataFrame) -> DataFrame:
        taken = mixing.mix_sources(d, mixing.word_count(d["text"]), ["doc_id"])
        return mixing.mixed_rows(taken, d.columns)

    return _apart(docs, mixed)


def shard(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Shuffle the documents and give each a shard and a slot in it."""
    shared_dir(spark)
    return sharding.assign_shards(docs, ["doc_id"])


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``; the last result, read back."""
    out = fresh_dir(spark, "corpus")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{out}/{name}")
        docs = spark.read.parquet(f"{out}/{name}")
    return docs
