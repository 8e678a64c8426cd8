"""Views, play loading, chart files and log triage."""

from __future__ import annotations

import os
import re
import tempfile

from pyspark.sql import functions as F

from playmart import jobs, schemas
from playmart.plans import dashboards, quality
from playmart.sources.warehouse import register_views
from tests.conftest import data_dir


def test_views_expose_tables_to_sql(spark):
    tables = jobs.loaded_warehouse(spark, data_dir("sf0.001"))
    register_views(tables)
    got = spark.sql("SELECT count(*) FROM songplays sp JOIN songs s ON sp.song_id = s.song_id").first()[0]
    assert got == tables["songplays"].join(tables["songs"], "song_id").count()


def test_load_plays_follows_the_source(spark):
    d = data_dir("sf0.001")
    tables, log = jobs.loaded_warehouse(spark, d), jobs.activity_log(spark, d)
    assert "level_user" in dashboards.load_plays(tables, log).columns
    assert "firstName" in dashboards.load_plays(None, log).columns
    assert "firstName" in dashboards.load_plays(tables, log, source="json").columns


def test_chart_report_writes_tables_and_images(spark):
    d = data_dir("sf0.001")
    out = tempfile.mkdtemp()
    result = dashboards.chart_data_report(None, jobs.activity_log(spark, d), out)
    charts = {r.chart for r in result.select("chart").distinct().collect()}
    assert charts == set(dashboards.CHARTS)
    for name in dashboards.CHARTS:
        svg = open(os.path.join(out, f"{name}.svg"), encoding="utf-8").read()
        assert svg.startswith("<svg")
        drawn = sum(int(v) for v in re.findall(r">(\d+)</text>", svg))
        assert drawn == result.where(F.col("chart") == name).agg(F.sum("play_count")).first()[0]
    days = result.where("chart = 'daily_plays'").count()
    assert days == jobs.plays_per_day_raw(spark, d).count()


def test_charts_of_the_warehouse_share_one_join(spark):
    tables = jobs.loaded_warehouse(spark, data_dir("odd"))
    found = dashboards.chart_aggregates(tables, None, tempfile.mkdtemp())
    one_by_one = {
        "top_tracks": jobs.top_tracks, "daily_plays": jobs.plays_per_day, "user_activity": jobs.plays_per_user,
        "plays_by_level": jobs.plays_per_level, "plays_by_weekday": jobs.plays_per_weekday,
        "artist_popularity": jobs.plays_per_artist,
    }
    assert found.keys() == one_by_one.keys()
    for name, job in one_by_one.items():
        assert [(r[0], r[1]) for r in found[name].collect()] == [(str(r[0]), r[1]) for r in job(spark, data_dir("odd")).collect()]
        assert "Join" not in found[name]._jdf.queryExecution().optimizedPlan().toString()


def test_triage_splits_the_log_without_loss(spark):
    log = jobs.activity_log(spark, data_dir("odd"))
    out = tempfile.mkdtemp() + "/triage"
    written = quality.write_triaged_log(log, out)["rows"]
    accepted = quality.read_triaged(log, out, "accepted")
    rejected = quality.read_triaged(log, out, "rejected")
    assert written == log.count() == accepted.count() + rejected.count()
    assert accepted.columns == log.columns
    reasons = {r.reason for r in rejected.select("reason").distinct().collect()}
    assert reasons <= set(quality.REASONS) and reasons


def test_both_parts_of_the_log_are_tables_even_if_no_row_is_rejected(spark):
    log = spark.createDataFrame([{"page": "Home", "ts": 1}], schemas.ACTIVITY_LOG)
    out = tempfile.mkdtemp() + "/triage"
    assert quality.write_triaged_log(log, out) == {"rows": 1}
    assert [spark.read.parquet(f"{out}/outcome={part}").count() for part in ("accepted", "rejected")] == [1, 0]


def test_leaderboard_report_prints_the_first_rows(spark, capsys):
    tables = jobs.loaded_warehouse(spark, data_dir("sf0.001"))
    dashboards.leaderboard_report(tables, tempfile.mkdtemp() + "/boards", printed=3)
    boards = capsys.readouterr().out.split("===\n")[1:]
    assert [board.count(" | ") // 3 for board in boards] == [3, 3, 3, 3]


def test_leaderboard_report_holds_each_board(spark):
    d = data_dir("sf0.001")
    tables = jobs.loaded_warehouse(spark, d)
    report = dashboards.leaderboard_report(tables, tempfile.mkdtemp() + "/boards")
    per_day = [
        (r.title, r.artist_name, r.plays)
        for r in report.where("board = 'top_track_per_day'").collect()
    ]
    want = [(r.title, r.artist_name, r.play_count) for r in jobs.top_track_per_day(spark, d).collect()]
    assert per_day == want
    totals = report.where("board = 'track_totals'").count()
    assert totals == jobs.track_totals(spark, d).count()
