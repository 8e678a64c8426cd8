"""Result ordering, and the shape of the physical plans at scale-relevant points."""

from __future__ import annotations

from playmart import jobs
from tests.conftest import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_reports_are_ordered(spark):
    d = data_dir("sf0.01")
    users = jobs.plays_per_user(spark, d).collect()
    assert [(-r.play_count, r.user) for r in users] == sorted((-r.play_count, r.user) for r in users)
    days = [r.play_day for r in jobs.plays_per_day_raw(spark, d).collect()]
    assert days == sorted(days)
    names = [r.weekday for r in jobs.plays_per_weekday(spark, d).collect()]
    order = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]
    assert names == [n for n in order if n in names]
    history = [(r.user_id, r.start_time) for r in jobs.listening_history(spark, d).collect()]
    assert history == sorted(history, key=lambda x: (x[0], x[1] is None, x[1]))
    weeks = [(r.year, r.week) for r in jobs.top_track_per_week(spark, d).collect()]
    assert weeks == sorted(weeks)


def test_play_filter_reaches_the_scan(spark):
    plan = jobs.filter_plays(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(page), EqualTo(page,NextSong)]" in plan


def test_scans_read_only_needed_columns(spark):
    df = jobs.plays_per_level_raw(spark, data_dir("sf0.001"))
    plan = _plan(df)
    read = plan[plan.index("ReadSchema: "):].split("\n")[0]
    assert read.startswith("ReadSchema: struct<level:string,page:string")
    assert "userAgent" not in read and "registration" not in read


def test_top_per_day_limits_before_the_shuffle(spark):
    df = jobs.top_track_per_day(spark, data_dir("sf0.001"))
    df.collect()
    assert "WindowGroupLimit" in _plan(df)


def test_no_python_or_cartesian_work_in_sql_queries(spark):
    d = data_dir("sf0.001")
    for name in ("fact_songplays", "wide_plays", "top_tracks", "check_foreign_keys",
                 "top_track_per_month", "unmatched_plays", "dim_users"):
        plan = _plan(getattr(jobs, name)(spark, d))
        for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert bad not in plan, (name, bad)


def test_leaderboards_aggregate_before_joining_dimensions(spark):
    df = jobs.top_track_per_day(spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    # the fact is counted per (day, song_id, artist_id) below the joins to songs and artists
    lines = plan.splitlines()
    first_join = next(i for i, line in enumerate(lines) if "Join Inner" in line)
    fact_agg = [
        i for i, line in enumerate(lines)
        if "Aggregate [" in line and "song_id" in line and "artist_id" in line and "AS _n#" in line
    ]
    assert fact_agg and fact_agg[0] > first_join
