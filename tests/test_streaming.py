"""Streams over several log files, stopped and restarted from their checkpoints.

The events are made up for the tests.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from playmart import jobs, schemas
from playmart.plans import star
from playmart.sources.warehouse import Warehouse
from playmart.streaming import plays as streams

DAY = 86_400_000


def _event(user, ts, song, level="free", item=1):
    row = {f: None for f in schemas.ACTIVITY_LOG.names}
    row.update(userId=user, ts=ts, page="NextSong", song=song, artist="X", level=level,
               sessionId=1, itemInSession=item, firstName="F", lastName="L")
    return row


BATCHES = [
    [_event("1", 100 * DAY, "A"), _event("2", 100 * DAY + 5, "B"), _event("1", 101 * DAY, "A", "paid", 2)],
    [_event("1", 95 * DAY, "A", "free", 0), _event(None, None, "A")],  # late rows, and a null instant
    [_event("2", 120 * DAY, "A"), _event("1", 100 * DAY, "A"), _event("1", 100 * DAY, "A")],  # repeats
]


@pytest.fixture()
def folder(spark):
    path = tempfile.mkdtemp(prefix="stream-in-")
    return path


def _drop(spark, folder, i):
    df = spark.createDataFrame(BATCHES[i], schemas.ACTIVITY_LOG).coalesce(1)
    df.write.parquet(os.path.join(folder, f"batch{i}"))
    # move the single data file up so the stream sees one file per batch
    sub = os.path.join(folder, f"batch{i}")
    part = next(f for f in os.listdir(sub) if f.endswith(".parquet"))
    os.rename(os.path.join(sub, part), os.path.join(folder, f"log-{i:03d}.parquet"))


def _all(spark):
    return spark.createDataFrame([e for b in BATCHES for e in b], schemas.ACTIVITY_LOG)


def _run_in_two_parts(spark, folder, start):
    checkpoint = tempfile.mkdtemp(prefix="ckpt-")
    _drop(spark, folder, 0)
    start(checkpoint)
    _drop(spark, folder, 1)
    _drop(spark, folder, 2)
    start(checkpoint)  # restarted with the same checkpoint


def test_daily_counts_survive_a_restart_and_count_late_rows(spark, folder):
    wh = Warehouse(spark, tempfile.mkdtemp())
    _run_in_two_parts(spark, folder, lambda ck: streams.start_daily_play_counts_stream(
        streams.read_log_stream(spark, folder, "log-*.parquet", files_per_batch=1), wh, ck,
        compact_every=2))
    assert len(wh.folders()["daily_play_count_updates"]) == 1  # compacted at batch 2
    got = sorted(map(tuple, streams.daily_play_counts(wh).collect()), key=repr)
    plays = star.raw_plays(_all(spark))
    want = plays.groupBy("play_day", "song", "artist").count()
    assert got == sorted(map(tuple, want.collect()), key=repr)


def _without_ids(df):
    return sorted(map(tuple, df.drop("songplay_id").collect()), key=repr)


def test_stream_facts_equal_batch_facts_with_unique_ids(spark, folder):
    wh = Warehouse(spark, tempfile.mkdtemp())
    catalog = spark.createDataFrame(
        [{**{f: None for f in schemas.SONG_CATALOG.names}, "song_id": s, "title": s,
          "artist_id": "R", "artist_name": "X"} for s in ("A", "B")], schemas.SONG_CATALOG)
    _run_in_two_parts(spark, folder, lambda ck: streams.start_songplays_stream(
        streams.read_log_stream(spark, folder, "log-*.parquet", files_per_batch=1), catalog, wh, ck))
    assert len(wh.folders()["songplays"]) == 3
    facts = wh.table("songplays")
    ids = [r.songplay_id for r in facts.collect()]
    assert len(ids) == len(set(ids)) and None not in ids
    assert _without_ids(facts) == _without_ids(star.fact_songplays(_all(spark), catalog))


def test_cached_catalog_gives_the_same_facts(spark, folder):
    wh = Warehouse(spark, tempfile.mkdtemp())
    catalog = spark.createDataFrame(
        [{**{f: None for f in schemas.SONG_CATALOG.names}, "song_id": s, "title": s,
          "artist_id": "R", "artist_name": "X"} for s in ("A", "B")], schemas.SONG_CATALOG)
    _run_in_two_parts(spark, folder, lambda ck: streams.start_songplays_stream(
        streams.read_log_stream(spark, folder, "log-*.parquet", files_per_batch=1), catalog, wh, ck,
        cache_catalog=True))
    assert _without_ids(wh.table("songplays")) == _without_ids(star.fact_songplays(_all(spark), catalog))


def test_user_levels_ignore_older_late_rows(spark, folder):
    wh = Warehouse(spark, tempfile.mkdtemp())
    _run_in_two_parts(spark, folder, lambda ck: streams.start_user_levels_stream(
        streams.read_log_stream(spark, folder, "log-*.parquet", files_per_batch=1), wh, ck))
    got = sorted(map(tuple, streams.user_levels(wh).collect()), key=repr)
    assert got == sorted(map(tuple, star.dim_users(_all(spark)).collect()), key=repr)
    assert dict((r.user_id, r.level) for r in streams.user_levels(wh).collect())["1"] == "paid"


def test_a_new_checkpoint_replaces_earlier_counts(spark, folder):
    wh = Warehouse(spark, tempfile.mkdtemp())
    for i in range(3):
        _drop(spark, folder, i)
        stream = streams.read_log_stream(spark, folder, "log-*.parquet")
        streams.start_daily_play_counts_stream(stream, wh, tempfile.mkdtemp(prefix="ckpt-"))
    counts = {(str(r.play_day), r.song): r.play_count for r in streams.daily_play_counts(wh).collect()}
    assert counts["1970-04-11", "A"] == 3


def test_hourly_counts_drop_events_behind_the_watermark(spark, folder):
    wh = Warehouse(spark, tempfile.mkdtemp())
    _run_in_two_parts(spark, folder, lambda ck: streams.start_hourly_plays_stream(
        streams.read_log_stream(spark, folder, "log-*.parquet", files_per_batch=1), wh, ck))
    rows = {r.hour_start.date().isoformat(): r.play_count for r in streams.hourly_plays(wh).collect()}
    # Day 95 arrived after the watermark had passed it; the newest day counts.
    assert "1970-04-06" not in rows and rows["1970-05-01"] == 1


STREAMS = ["stream_songplays", "stream_daily_play_counts", "stream_user_levels", "stream_hourly_plays_watermarked"]


@pytest.mark.parametrize("name", STREAMS)
def test_streams_read_a_table_in_one_file_or_many(spark, small_dir, name):
    many = tempfile.mkdtemp(prefix="parts-")
    for table in ("activity_log", "song_catalog"):
        path = f"{small_dir}/{table}.parquet"
        spark.read.parquet(path).coalesce(1).write.parquet(f"{many}/{table}.parquet")
    one, parts = (getattr(jobs, name)(spark, d).drop("songplay_id") for d in (small_dir, many))
    assert one.count() == parts.count() > 0
    assert one.exceptAll(parts).isEmpty()
