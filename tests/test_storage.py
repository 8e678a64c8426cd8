"""Warehouse loads: all tables at once, restart after a stop, once-only batches.

Users and events built here are made up for the tests.
"""

from __future__ import annotations

import glob
import os
import tempfile

import pytest

from playmart import schemas
from playmart.plans import incremental
from playmart.plans.star import star_tables
from playmart.sources.feeds import read_activity_log, read_song_catalog
from playmart.sources.warehouse import Warehouse, create_warehouse_tables, schema_mismatches
from tests import sample


@pytest.fixture(scope="module")
def feeds():
    folder = tempfile.mkdtemp(prefix="storage-")
    songs = sample.write_json_lines(folder, "songs", sample.song_records())
    logs = sample.write_json_lines(folder, "logs", sample.event_records())
    return songs, logs


def _content(tables):
    return {name: sorted(map(tuple, df.collect()), key=repr) for name, df in tables.items()}


def _stopped_load(spark, root, batch, frames):
    """A load that wrote some tables and stopped before its success file."""
    wh = Warehouse(spark, root)
    wh.load(batch, whole=frames)
    (success,) = glob.glob(f"{root}/*/_SUCCESS")
    os.rename(success, f"{success}.not-written")
    assert not wh.folders()  # readers see nothing of the stopped run
    return os.path.dirname(success)


def test_upserts_replace_keys_null_safely(spark):
    existing = spark.createDataFrame(
        [("1", "A", "B", "F", "free"), ("1", "A", "B", "F", "paid"), (None, "N", "N", "M", "free"),
         ("5", "K", "L", "M", "free")],
        schemas.USERS,
    )
    log = spark.createDataFrame(
        [{**{f: None for f in schemas.ACTIVITY_LOG.names}, "userId": u, "page": "NextSong", "ts": 9,
          "firstName": "Z", "lastName": "Y", "level": "paid"} for u in ("1", None)],
        schemas.ACTIVITY_LOG,
    )
    merged = sorted(map(tuple, incremental.upsert_users(existing, log).collect()), key=repr)
    assert merged == sorted(
        [("5", "K", "L", "M", "free"), ("1", "Z", "Y", None, "paid"), (None, "Z", "Y", None, "paid")],
        key=repr,
    )


def test_declaring_tables_twice_keeps_data(spark):
    location = tempfile.mkdtemp()
    first = create_warehouse_tables(spark, location, "decl_test")
    spark.sql("INSERT INTO decl_test.users VALUES ('1', 'A', 'B', 'F', 'free')")
    second = create_warehouse_tables(spark, location, "decl_test")
    assert sorted(map(tuple, first.collect())) == sorted(map(tuple, second.collect()))
    assert spark.table("decl_test.users").count() == 1
    assert first.count() == sum(len(s) for s in schemas.WAREHOUSE.values())


def test_schema_check_names_type_differences(spark):
    stored = spark.createDataFrame([], "song_id string, title string, artist_id string, year int").schema
    assert schema_mismatches("songs", stored) == [
        "songs.year is int, declared bigint", "songs.duration is missing"
    ]
    assert schema_mismatches("songs", schemas.SONGS) == []
