"""Results, ids included, do not depend on input order or partitioning."""

from __future__ import annotations

import collections

import pytest
from pyspark.sql import functions as F

from playmart import jobs
from playmart.plans import leaderboards, star
from tests.conftest import data_dir


def _bag(df):
    return collections.Counter(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def feeds(spark):
    d = data_dir("odd")
    return jobs.song_catalog(spark, d), jobs.activity_log(spark, d)


@pytest.mark.parametrize("parts", [1, 3, 11])
def test_star_tables_ignore_partitioning(spark, feeds, parts):
    catalog, log = feeds
    base = star.star_tables(catalog, log)
    shuffled = star.star_tables(
        catalog.repartition(parts).orderBy(F.rand(parts)), log.repartition(parts).orderBy(F.rand(parts + 1))
    )
    for name in ("users", "time_table", "songplays", "artists", "songs"):
        assert _bag(base[name]) == _bag(shuffled[name]), name


def test_leaderboard_ignores_partitioning(spark):
    t = jobs.loaded_warehouse(spark, data_dir("odd"))
    base = leaderboards.top_track_per_week(t["songplays"], t["songs"], t["artists"], t["time_table"])
    moved = leaderboards.top_track_per_week(
        t["songplays"].repartition(7), t["songs"].repartition(2), t["artists"], t["time_table"].repartition(5)
    )
    assert [tuple(r) for r in base.collect()] == [tuple(r) for r in moved.collect()]
