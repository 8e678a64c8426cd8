"""Queries whose rows SQL cannot fix (ids, sketches, streams), checked another way."""

from __future__ import annotations

import collections

from pyspark.sql import functions as F

from playmart import jobs
from playmart.plans import reports
from tests.compare import duck
from tests.conftest import data_dir

PAIRS_SQL = """
SELECT count(*) FROM activity_log l JOIN song_catalog c
  ON l.song = c.title AND l.artist = c.artist_name
WHERE l.page = 'NextSong'
"""


def _without_ids(df):
    return collections.Counter(tuple(r) for r in df.drop("songplay_id").collect())


def test_fact_has_one_unique_id_per_pair(spark):
    d = data_dir("odd")
    fact = jobs.fact_songplays(spark, d)
    got = fact.agg(F.count("*"), F.countDistinct("songplay_id")).first()
    pairs = duck(d).execute(PAIRS_SQL).fetchone()[0]
    assert tuple(got) == (pairs, pairs)


def test_incremental_load_keeps_old_rows_and_continues_ids(spark):
    d = data_dir("odd")
    loaded = jobs.loaded_warehouse(spark, d)["songplays"]
    old_max = loaded.agg(F.max("songplay_id")).first()[0]
    result = jobs.incremental_load_songplays(spark, d)
    fresh = result.where(F.col("songplay_id") > old_max)
    assert result.count() == loaded.count() + jobs.fact_songplays(spark, d).count()
    assert _without_ids(result.where(F.col("songplay_id") <= old_max)) == _without_ids(loaded)
    assert _without_ids(fresh) == _without_ids(jobs.fact_songplays(spark, d))
    assert fresh.select("songplay_id").distinct().count() == fresh.count()


def test_stream_built_facts_equal_batch_facts(spark):
    d = data_dir("odd")
    streamed = jobs.stream_songplays(spark, d)
    assert _without_ids(streamed) == _without_ids(jobs.fact_songplays(spark, d))
    assert streamed.select("songplay_id").distinct().count() == streamed.count()


def test_approx_top_tracks_equals_exact_on_the_log(spark):
    d = data_dir("odd")
    assert [tuple(r) for r in jobs.approx_top_tracks(spark, d).collect()] == [
        tuple(r) for r in jobs.top_tracks_raw(spark, d).collect()
    ]


def test_approx_top_tracks_of_logs_without_labelled_plays(spark):
    log = jobs.activity_log(spark, data_dir("odd"))
    assert reports.approx_top_tracks(log.limit(0)).count() == 0
    assert reports.approx_top_tracks(log.where("song is null")).count() == 0


def test_hourly_stream_counts_every_final_hour(spark):
    d = data_dir("sf0.001")
    hourly = {r.hour_start: r.play_count for r in jobs.stream_hourly_plays_watermarked(spark, d).collect()}
    plays = jobs.raw_plays(spark, d).where(F.col("start_time").isNotNull())
    exact = {
        r.h: r.n
        for r in plays.groupBy(F.window("start_time", "1 hour").start.alias("h")).agg(F.count("*").alias("n")).collect()
    }
    # One micro-batch: nothing is late, and every hour the watermark has passed is final.
    assert hourly and all(exact[h] == n for h, n in hourly.items())
    assert len(hourly) >= len(exact) - 2


def test_smoke_checks_agree_with_the_audits(spark):
    d = data_dir("sf0.001")
    checks = jobs.warehouse_smoke_checks(spark, d)
    counts = {r.subject: r.value for r in checks.where("check = 'row_count'").collect()}
    assert counts == {r.table_name: r.row_count for r in jobs.table_row_counts(spark, d).collect()}
    orphans = checks.where("check = 'orphan_songplays'").first().value
    assert orphans == jobs.orphan_songplays(spark, d).first()[0]
    history = checks.where("check = 'listening_history'").agg(F.sum("value")).first()[0]
    assert history == jobs.listening_history(spark, d).count()
