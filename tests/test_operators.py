"""Generic operators against brute-force versions on small rows built here."""

from __future__ import annotations

import collections
import random

from pyspark.sql import functions as F

from playmart import jobs
from playmart.operators import keys
from playmart.operators.keys import ID_BUCKETS, with_rank, with_stable_ids
from playmart.operators.ranking import top_per_group
from playmart.plans import incremental, star
from tests.conftest import data_dir


def _numbered(df):
    return collections.Counter((r.a, r.b, r.id) for r in df.collect())


def test_ids_depend_on_rows_only(spark):
    rows = [(i % 7, f"v{i % 5}") for i in range(200)] + [(1, "copy")] * 50
    df = spark.createDataFrame(rows, "a int, b string")
    first = with_stable_ids(df, "id", start=100)
    ids = [r.id for r in first.collect()]
    assert len(set(ids)) == len(rows) and min(ids) > 100
    setting = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "5")
    again = _numbered(with_stable_ids(df.repartition(5).orderBy(F.rand(3)), "id", start=100))
    spark.conf.set("spark.sql.shuffle.partitions", setting)
    assert _numbered(first) == again


def test_rows_with_few_copies_are_not_gathered_before_the_shuffle(spark):
    # A partial aggregate would hold all rows of a task in memory.
    df = spark.range(3000).select((F.col("id") % 1000).alias("a"), F.lit("x").alias("b"))
    ids = with_stable_ids(df, "id")
    assert ids.select("id").distinct().count() == 3000
    ids.collect()
    plan = ids._jdf.queryExecution().executedPlan().toString()
    final = plan[plan.index("Final Plan"):plan.index("Initial Plan")]
    assert "Exchange" in final and "HashAggregate" not in final


def test_more_rows_are_numbered_in_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(keys, "_TASK_ROWS", 100)
    df = spark.range(3000).select((F.col("id") % 1000).alias("a"), F.lit("x").alias("b"))
    ids = with_stable_ids(df, "id", about=3000)
    assert ids.rdd.getNumPartitions() == 30
    assert _numbered(ids) == _numbered(with_stable_ids(df, "id"))


def test_tasks_that_number_rows_are_not_merged_by_packed_size(spark, monkeypatch):
    monkeypatch.setattr(keys, "_TASK_ROWS", 1000)
    df = spark.range(4000).select((F.col("id") % 1000).alias("a"), F.lit("x").alias("b"))
    ids = with_stable_ids(df, "id", about=4000)
    sizes = ids.groupBy(F.spark_partition_id()).count().collect()
    assert len(sizes) == 4


def test_top_per_group_matches_sorting(spark):
    rows = [(g, v) for g in range(5) for v in random.Random(g).sample(range(100), 20)]
    df = spark.createDataFrame(rows, "g int, v int")
    got = {(r.g, r.v) for r in top_per_group(df, ["g"], [F.col("v").desc()], n=3).collect()}
    want = {(g, v) for g in range(5) for v in sorted((v for gg, v in rows if gg == g), reverse=True)[:3]}
    assert got == want


def test_copies_of_a_hot_row_go_to_several_buckets(spark):
    base = spark.range(20_000).select((F.col("id") % 997).alias("a"), F.col("id").cast("string").alias("b"))
    hot = spark.range(40_000).select(F.lit(1).cast("bigint").alias("a"), F.lit("hot").alias("b"))
    ids = with_stable_ids(base.unionByName(hot).repartition(7), "id")
    assert tuple(ids.agg(F.count("*"), F.countDistinct("id")).first()) == (60_000, 60_000)
    buckets = ids.where("b = 'hot'").select(((F.col("id") - 1) % ID_BUCKETS).alias("b")).distinct()
    assert buckets.count() == 3
    plan = ids._jdf.queryExecution().executedPlan().toString()
    assert "partial_count" in plan  # copies collapse before the shuffle


def test_plays_of_a_large_batch_are_not_sorted_where_they_are_read(spark, monkeypatch):
    tables, log = jobs.loaded_warehouse(spark, data_dir("sf0.001")), jobs.activity_log(spark, data_dir("sf0.001"))
    want = incremental.upsert_users(tables["users"], log)
    monkeypatch.setattr(keys, "_TASK_ROWS", 100)
    found = incremental.upsert_users(tables["users"], log)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Sort" not in plan[plan.rindex("REPARTITION_BY_NUM"):]
    assert found.count() == want.count() and found.exceptAll(want).isEmpty()


def test_instants_of_a_large_log_are_compared_after_the_shuffle(spark, monkeypatch):
    log = jobs.activity_log(spark, data_dir("sf0.001"))
    few = star.play_instants(log)
    want = few.count()
    monkeypatch.setattr(keys, "_TASK_ROWS", 100)
    found = star.play_instants(log)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" not in plan[plan.rindex("REPARTITION_BY_NUM"):]
    assert found.count() == want and found.exceptAll(few).isEmpty()


def test_instants_are_merged_into_a_large_time_table_without_sorting(spark, monkeypatch):
    existing = spark.createDataFrame([(None,), (0,), (1000,)], "ts bigint").select(F.timestamp_millis("ts").alias("start_time"))
    existing = star.time_rows(existing)
    log = spark.createDataFrame([(None, "NextSong"), (1000, "NextSong"), (2000, "NextSong"), (2000, "NextSong"), (3000, "Home")], "ts bigint, page string")
    monkeypatch.setattr(keys, "_TASK_ROWS", 2)
    found = incremental.new_time_rows(existing, log)
    assert [r.start_time.timestamp() for r in found.collect()] == [2]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "REPARTITION_BY_NUM" in plan and "Sort" not in plan


def test_existing_rows_of_a_large_table_are_not_sorted_to_replace_some(spark, monkeypatch):
    catalog = jobs.song_catalog(spark, data_dir("sf0.001"))
    existing = jobs.loaded_warehouse(spark, data_dir("sf0.001"))["songs"]
    want = incremental.upsert_songs(existing, catalog)
    monkeypatch.setattr(keys, "_TASK_ROWS", 100)
    found = incremental.upsert_songs(existing, catalog)
    assert "ShuffledHashJoin" in found._jdf.queryExecution().executedPlan().toString()
    assert found.count() == want.count() and found.exceptAll(want).isEmpty()


def test_rank_matches_a_sorted_list(spark):
    rows = [(i % 13, f"k{i:04d}") for i in range(3000)]
    df = spark.createDataFrame(rows, "score int, key string").repartition(5)
    ranked = with_rank(df, [F.col("score").desc(), F.col("key")], "rank", partitions=6)
    got = sorted((r["rank"], r.score, r.key) for r in ranked.collect())
    want = [(i + 1, s, k) for i, (s, k) in enumerate(sorted(rows, key=lambda r: (-r[0], r[1])))]
    assert got == want
