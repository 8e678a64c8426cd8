"""Churn, payouts and autoplay on rows counted by hand, and churn against what happened."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from playmart import jobs, schemas
from playmart.plans.autoplay import next_songs
from playmart.plans.churn import predict_churn
from playmart.plans.payouts import artist_payouts
from tests.conftest import data_dir

DAY = 86_400_000


def facts(spark, plays):
    """Play facts of (user, level, artist, UTC day of 2018 from 0)."""
    start = dt.datetime(2018, 1, 1, 12, tzinfo=dt.timezone.utc)
    rows = [
        (None if day is None else start + dt.timedelta(days=day), user, level, 1, None, None, "S", artist, n)
        for n, (user, level, artist, day) in enumerate(plays)
    ]
    return spark.createDataFrame(rows, schemas.SONGPLAYS)


def test_payouts_divide_one_fee_per_listener(spark):
    plays = [("a", "paid", "X", 0)] * 3 + [
        ("a", "paid", "Y", 30), ("a", "paid", "Y", 31), ("b", "paid", "X", 1), ("a ", "paid", "Y", 2),
        ("c", "free", "X", 1), ("c", "Paid", "X", 1), (None, "paid", "X", 1), ("a", "paid", None, 1), ("a", "paid", "X", None),
    ]
    got = {(r.month, r.artist_id): (r.payout, r.listeners, r.play_count) for r in artist_payouts(facts(spark, plays), 2).collect()}
    assert got == {(1, "X"): (3.5, 2, 4), (1, "Y"): (2.5, 2, 2), (2, "Y"): (2.0, 1, 1)}


def test_the_next_song_may_come_on_the_next_day(spark):
    # Made-up events: user, session, time, number in the session, page, song.
    events = [
        ("u", 1, 10, 1, "NextSong", "A"), ("u", 1, 20, 2, "Home", None), ("u", 1, 30, 3, "NextSong", "B"),
        ("u", 1, 30, 3, "NextSong", "B"), ("u", 1, 3 * DAY, 4, "NextSong", "A"), ("u", 1, 3 * DAY, 5, "NextSong", "C"),
        ("u", 1, 4 * DAY, None, "NextSong", "C"), ("u", 2, 40, 1, "NextSong", "A"), ("v", 2, 50, 1, "NextSong", "C"),
        ("v", 2, 60, 1, "NextSong", "A"), ("v", 2, 60, 2, "NextSong", "B"), (None, 2, 60, 2, "NextSong", "C"),
    ]
    log = spark.createDataFrame(
        [(*e, "artist") for e in events],
        "userId string, sessionId bigint, ts bigint, itemInSession bigint, page string, song string, artist string",
    )
    got = [(r.song, r["rank"], r.next_song, r.follow_count) for r in next_songs(log).collect()]
    assert sorted(got) == [("A", 1, "B", 2), ("A", 2, "C", 1), ("B", 1, "A", 1), ("C", 1, "A", 1)]
    assert next_songs(log, top=1).where("song = 'A'").count() == 1
    assert next_songs(log.limit(0)).count() == 0


def test_churn_is_predicted_better_than_by_its_share(spark):
    plays = jobs.loaded_warehouse(spark, data_dir("sf0.01"))["songplays"].where("user_id is not null")
    latest = plays.agg(F.max("start_time")).first()[0]
    then = F.lit(latest) - F.expr("interval 30 days")
    predicted = predict_churn(plays.where(F.col("start_time") <= then))
    stayed = plays.where(F.col("start_time") > then).select("user_id").distinct().withColumn("stayed", F.lit(1))
    outcome = F.when(F.col("stayed").isNull(), 1.0).otherwise(0.0)
    error, spread = (
        predicted.join(stayed, "user_id", "left")
        .agg(F.avg((F.col("churn_probability") - outcome) ** 2), F.var_pop(outcome)).first()
    )
    assert error <= 0.9 * spread


@pytest.mark.parametrize(
    "plays",
    [
        [],
        [("a", "free", "X", None), (None, "free", "X", 3)],
        [("a", "free", "X", 3)],
        [("a", "free", "X", 3), ("a", "free", "X", 90), ("b", "free", "X", 50), ("b", "free", "X", 50)],
        [(user, "free", "X", day) for day in range(0, 200, 10) for user in "ab"],
    ],
)
def test_few_plays_still_give_everyone_a_probability(spark, plays):
    got = predict_churn(facts(spark, plays)).collect()
    assert sorted(r.user_id for r in got) == sorted({user for user, _, _, day in plays if user and day is not None})
    assert all(0 <= r.churn_probability <= 1 for r in got)


def test_churn_is_predicted_in_a_session_that_has_observed_a_metric(spark):
    rows = Observation()
    spark.range(3).observe(rows, F.count(F.lit(1)).alias("rows")).collect()
    assert rows.get == {"rows": 3}
    plays = [("a", "free", "X", 3), ("a", "free", "X", 90), ("b", "free", "X", 50), ("b", "free", "X", 50)]
    assert {r.user_id for r in predict_churn(facts(spark, plays)).collect()} == {"a", "b"}
