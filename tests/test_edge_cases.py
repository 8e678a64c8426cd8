"""Edge cases of the warehouse semantics, each on a few rows built here.

Names, ids and agents are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import pathlib
import tempfile

from playmart import schemas
from playmart.plans import leaderboards, reports, star, wide
from playmart.plans.quality import check_not_null
from playmart.sources.feeds import read_activity_log, read_song_catalog
from tests import sample


def _log(spark, events):
    """Events as dicts with only the fields that matter; the rest null."""
    rows = [{f: e.get(f) for f in schemas.ACTIVITY_LOG.names} for e in events]
    return spark.createDataFrame(rows, schemas.ACTIVITY_LOG)


def _catalog(spark, songs):
    rows = [{f: s.get(f) for f in schemas.SONG_CATALOG.names} for s in songs]
    return spark.createDataFrame(rows, schemas.SONG_CATALOG)


def play(user, ts, song="A", artist="X", **extra):
    return {"userId": user, "ts": ts, "page": "NextSong", "song": song, "artist": artist,
            "sessionId": 1, "itemInSession": 1, **extra}


def test_user_shows_level_of_latest_play(spark):
    log = _log(spark, [
        play("7", 1000, level="free", firstName="A", lastName="B"),
        play("7", 5000, level="paid", firstName="A", lastName="B"),
        play("7", 3000, level="free", firstName="A", lastName="B"),
    ])
    assert [tuple(r) for r in star.dim_users(log).collect()] == [("7", "A", "B", None, "paid")]
    cat = _catalog(spark, [{"song_id": "S1", "title": "A", "artist_id": "R1", "artist_name": "X"}])
    levels = sorted(r.level for r in star.fact_songplays(log, cat).collect())
    assert levels == ["free", "free", "paid"]


def test_ties_give_the_same_winner_in_any_order(spark):
    facts = [("S1", "R1", 0), ("S2", "R1", 0), ("S1", "R1", 1), ("S2", "R1", 1)]
    songs = spark.createDataFrame([("S1", "beta", "R1", 1, 1.0), ("S2", "alpha", "R1", 1, 1.0)], schemas.SONGS)
    artists = spark.createDataFrame([("R1", "Band", None, None, None)], schemas.ARTISTS)
    winners = set()
    for seed in range(3):
        rows = sorted(facts, key=lambda f: hash((f, seed)))
        sp = spark.createDataFrame(
            [(dt.datetime(2020, 1, 1, h), "1", "free", 1, "x", "y", s, a, i)
             for i, (s, a, h) in enumerate(rows)], schemas.SONGPLAYS
        ).repartition(3)
        winners.add(tuple(leaderboards.top_track_per_day(sp, songs, artists).first()))
    assert winners == {(dt.date(2020, 1, 1), "alpha", "Band", 2)}


def test_unmatched_and_case_variants_stay_out_of_the_fact(spark):
    log = _log(spark, [play("1", 1000), play("1", 2000, song="a"), play("2", 3000, song="Z")])
    cat = _catalog(spark, [{"song_id": "S1", "title": "A", "artist_id": "R1", "artist_name": "X"}])
    assert star.fact_songplays(log, cat).count() == 1
    assert star.dim_users(log).count() == 2
    assert star.dim_time(log).count() == 3
    assert star.raw_plays(log).count() == 3


def test_repeated_catalog_record_repeats_the_play(spark):
    log = _log(spark, [play("1", 1000)])
    rec = {"song_id": "S1", "title": "A", "artist_id": "R1", "artist_name": "X"}
    cat = _catalog(spark, [rec, rec])
    assert star.fact_songplays(log, cat).count() == 2
    assert star.dim_songs(cat).count() == 1


def test_iso_weeks_at_a_year_end(spark):
    songs = spark.createDataFrame([("S1", "T", "R1", 1, 1.0)], schemas.SONGS)
    artists = spark.createDataFrame([("R1", "Band", None, None, None)], schemas.ARTISTS)
    log = _log(spark, [play("1", 1704067200000), play("1", 1735516800000)])  # 2024-01-01, 2024-12-30
    time_table = star.dim_time(log)
    sp = spark.createDataFrame(
        [(r.start_time, "1", "free", 1, "x", "y", "S1", "R1", i) for i, r in enumerate(time_table.collect())],
        schemas.SONGPLAYS,
    )
    assert leaderboards.top_track_per_week(sp, songs, artists, time_table).count() == 1
    iso = leaderboards.top_track_per_week_iso(sp, songs, artists, time_table)
    assert sorted((r.week, r.iso_year) for r in iso.collect()) == [(1, 2024), (1, 2025)]


def test_calendar_parts_are_utc_whatever_the_session_zone(spark):
    log = _log(spark, [play("1", 1538352060000)])
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        row = star.dim_time(log).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert (row.hour, row.day, row.week, row.month, row.year, row.weekday) == (0, 1, 40, 10, 2018, 2)


def test_milliseconds_are_exact(spark):
    log = _log(spark, [play("1", 1093996800000), play("1", 1093996800001)])  # 2004
    got = sorted(r.start_time for r in star.dim_time(log).collect())
    assert got[1] - got[0] == dt.timedelta(milliseconds=1)


def test_null_user_is_in_the_fact_but_not_in_joins(spark):
    log = _log(spark, [play(None, 1000), play("1", 2000)])
    cat = _catalog(spark, [{"song_id": "S1", "title": "A", "artist_id": "R1", "artist_name": "X"}])
    fact = star.fact_songplays(log, cat)
    users = star.dim_users(log)
    assert fact.count() == 2 and users.count() == 2
    songs, artists = star.dim_songs(cat), star.dim_artists(cat)
    assert wide.listening_history(fact, users, songs, artists).count() == 1
    tables = {"artists": artists, "songs": songs, "users": users,
              "time_table": star.dim_time(log), "songplays": fact}
    nulls = {(r.table_name, r.column_name): r.violations for r in check_not_null(tables).collect()}
    assert nulls[("songplays", "user_id")] == 1


def test_null_names_and_levels_are_left_out_of_reports(spark):
    log = _log(spark, [play("1", 1000, firstName="A", lastName=None, level=None),
                       play("2", 2000, firstName="C", lastName="D", level="paid")])
    assert [tuple(r) for r in reports.plays_per_user_raw(log).collect()] == [("C D", 1)]
    assert [tuple(r) for r in reports.plays_per_level_raw(log).collect()] == [("paid", 1)]


def test_history_orders_user_ids_as_text(spark):
    sp = spark.createDataFrame(
        [(dt.datetime(2020, 1, 1), u, "free", 1, "x", "y", "S1", "R1", i) for i, u in enumerate(["2", "10", ""])],
        schemas.SONGPLAYS,
    )
    users = spark.createDataFrame([(u, "F", "L", "F", "free") for u in ["2", "10", ""]], schemas.USERS)
    songs = spark.createDataFrame([("S1", "T", "R1", 1, 1.0)], schemas.SONGS)
    artists = spark.createDataFrame([("R1", "Band", None, None, None)], schemas.ARTISTS)
    order = [r.user_id for r in wide.listening_history(sp, users, songs, artists).collect()]
    assert order == ["", "10", "2"]


def test_user_without_plays_is_absent(spark):
    log = _log(spark, [{"userId": "9", "ts": 1000, "page": "Home"}, play("1", 2000)])
    assert [r.user_id for r in star.dim_users(log).collect()] == ["1"]


def test_malformed_json_line_becomes_a_null_row(spark):
    folder = tempfile.mkdtemp()
    path = pathlib.Path(folder, "log.json")
    # The second line is deliberately broken JSON, made up for the test.
    path.write_text('{"userId": "1", "page": "NextSong", "ts": 5}\n{not json\n')
    log = read_activity_log(spark, str(path), "json")
    assert log.count() == 2
    assert star.filter_plays(log).count() == 1


def test_path_forms_read_the_same_rows(spark):
    folder = tempfile.mkdtemp()
    songs = sample.write_json_lines(folder, "songs", sample.song_records())
    forms = [songs, pathlib.Path(songs), pathlib.Path(songs).as_uri()]
    got = [sorted(tuple(r) for r in read_song_catalog(spark, p, "json").collect()) for p in forms]
    assert got[0] == got[1] == got[2] and len(got[0]) == 5


def test_weekdays_from_start_time_monday_first(spark):
    base = 1704067200000  # Monday 2024-01-01 UTC
    log = _log(spark, [play("1", base + d * 86_400_000) for d in range(7)])
    names = [r.weekday for r in reports.plays_per_weekday_raw(log).collect()]
    assert names == ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]


def test_level_changes_across_chunks_match_a_plain_window(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    rnd = __import__("random").Random(11)
    events = []
    for i in range(3000):  # made-up plays; user "hot" has most of them
        user = "hot" if i % 3 else f"u{i % 7}"
        events.append(play(user, 1000 + rnd.randrange(5000), level=rnd.choice(["free", "paid"]),
                           sessionId=rnd.randrange(3), itemInSession=rnd.randrange(4)))
    events += [dict(events[0]) for _ in range(200)]  # one play delivered many times
    log = _log(spark, events)
    got = sorted(map(tuple, reports.level_changes(log, chunk_ms=7).collect()), key=repr)
    order = [F.col(c).asc_nulls_first() for c in ("ts", "sessionId", "itemInSession", "level")]
    plays = star.raw_plays(log).select("userId", "ts", "sessionId", "itemInSession", "level", "start_time").distinct()
    w = Window.partitionBy("userId").orderBy(*order)
    plain = plays.withColumn("prev", F.lag("level").over(w)).where("prev IS NOT NULL AND prev != level")
    want = sorted(((r.userId, r.start_time, r.prev, r.level) for r in plain.collect()), key=repr)
    assert got == want and len(got) > 100
