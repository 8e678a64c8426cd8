"""The hand-counted sample, from JSON feeds through a warehouse to the reports."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from playmart.plans import  reports
from playmart.plans.star import raw_plays
from playmart.sources.feeds import read_activity_log
from tests import sample

NEW_YEARS_EVE, NEW_YEAR = dt.date(2018, 12, 31), dt.date(2019, 1, 1)
SUNDAY, MONDAY = dt.date(2019, 1, 6), dt.date(2019, 1, 7)


@pytest.fixture(scope="module")
def log(spark):
    folder = tempfile.mkdtemp(prefix="sample-log-")
    return read_activity_log(spark, sample.write_json_lines(folder, "log", sample.event_records()), "json")


def rows(df):
    return [tuple(r) for r in df.collect()]


def five(t):
    return t["songplays"], t["users"], t["songs"], t["artists"], t["time_table"]


def test_reports_of_the_log(log):
    assert rows(reports.plays_per_day_raw(log)) == [(NEW_YEARS_EVE, 2), (NEW_YEAR, 1), (SUNDAY, 1), (MONDAY, 2)]
    assert dict(rows(reports.plays_per_level_raw(log))) == {"free": 4, "paid": 2}
    assert rows(reports.plays_per_weekday_raw(log)) == [("Monday", 4), ("Tuesday", 1), ("Sunday", 1)]
    assert rows(reports.plays_per_artist_raw(log)) == [("North Pier", 3), ("Fern & Co", 2), ("Lumen", 1)]
    assert raw_plays(log).count() == 6


def test_an_upgrade_counts_for_the_latest_visit_only(spark):
    day = 86_400_000
    # Made-up events: user 1 visits in two weeks and upgrades after the second; user 2 is paid already.
    events = [
        ("1", 4 * day, "Upgrade", "free"), ("1", 11 * day, "Upgrade", "free"), ("1", 12 * day, "Submit Upgrade", "free"),
        ("1", 13 * day, "NextSong", "paid"), ("2", 11 * day, "Upgrade", "paid"), ("2", 12 * day, "NextSong", "paid"),
    ]
    funnel = reports.upgrade_funnel(spark.createDataFrame(events, "userId string, ts bigint, page string, level string"))
    assert sorted(rows(funnel)) == [(1970, 2, 1, 0, 0), (1970, 3, 1, 1, 1)]
