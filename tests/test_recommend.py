"""Recommendations: shape, unplayed songs only, and held-out quality."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from playmart import jobs, schemas
from playmart.plans import recommend as rec
from tests.conftest import data_dir


def test_ten_unplayed_songs_per_user_with_falling_scores(spark):
    sp = jobs.loaded_warehouse(spark, data_dir("sf0.001"))["songplays"]
    recs = rec.recommend_tracks(sp)
    feedback = rec.play_feedback(sp)
    assert recs.join(feedback, ["user_id", "song_id"]).count() == 0
    per_user = {r.user_id: r.n for r in recs.groupBy("user_id").agg(F.count("*").alias("n")).collect()}
    n_songs = feedback.select("song_id").distinct().count()
    played = {r.user_id: r.n for r in feedback.groupBy("user_id").agg(F.count("*").alias("n")).collect()}
    assert set(per_user) == set(played)
    assert all(per_user[u] == min(10, n_songs - played[u]) for u in played)
    rows = recs.orderBy("user_id", "rank").collect()
    for a, b in zip(rows, rows[1:]):
        if a.user_id == b.user_id:
            assert b.rank == a.rank + 1 and b.score <= a.score


def test_held_out_hit_rate_at_least_popularity(spark):
    sp = jobs.loaded_warehouse(spark, data_dir("sf0.01"))["songplays"]
    train, held = rec.split_latest_play(sp)
    feedback = rec.play_feedback(train)
    ours = rec.hit_rate(rec.recommend_unplayed(feedback, rec.choose_tastes(train, feedback)), held, feedback)
    baseline = rec.popularity_hit_rate(held, feedback)
    assert ours >= baseline


def test_popularity_hit_rate_formula_matches_recommendations(spark):
    sp = jobs.loaded_warehouse(spark, data_dir("sf0.001"))["songplays"]
    train, held = rec.split_latest_play(sp)
    feedback = rec.play_feedback(train)
    direct = rec.hit_rate(rec.recommend_unplayed(feedback), held, feedback)
    assert direct == rec.popularity_hit_rate(held, feedback)


def test_groups_follow_user_tastes_when_they_exist(spark):
    # Made-up listening: two groups of users who each play only their own group's songs.
    rnd = random.Random(5)
    rows, i = [], 0
    for u in range(60):
        group = u % 2
        for _ in range(10):
            song = f"S{group}-{rnd.randrange(40)}"
            rows.append((dt.datetime(2020, 1, 1) + dt.timedelta(minutes=i), f"u{u}", "free", 1,
                         None, None, song, "R", i))
            i += 1
    sp = spark.createDataFrame(rows, schemas.SONGPLAYS)
    feedback = rec.play_feedback(sp)
    tastes = rec.taste_groups(feedback, rec.TasteSettings(groups=2, rank=4, max_iter=8))
    recs = rec.recommend_unplayed(feedback, tastes, 5)
    wrong = recs.where(
        F.substring("song_id", 2, 1).cast("int") != F.substring("user_id", 2, 3).cast("int") % 2
    ).count()
    assert wrong < 0.2 * recs.count()


def test_no_plays_give_no_recommendations(spark):
    assert rec.recommend_tracks(spark.createDataFrame([], schemas.SONGPLAYS)).count() == 0


def test_plays_are_counted_once_for_all_steps(spark):
    plays = jobs.loaded_warehouse(spark, data_dir("sf0.001"))["songplays"]
    plan = rec.recommend_tracks(plays)._jdf.queryExecution().optimizedPlan().toString()
    assert "Relation" not in plan
