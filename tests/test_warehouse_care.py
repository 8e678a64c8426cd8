"""Recovering plays, preparing a database load, daily loads, erasure and publishing."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from playmart import jobs, schemas
from playmart.plans import database, erasure, incremental, recovery
from playmart.sources.storage import fresh_dir
from playmart.sources.warehouse import Warehouse
from tests.conftest import data_dir

# Made-up names: the catalog writes e with an accent as one character, the log as two.
COMPOSED, DECOMPOSED = "Caf\u00e9", "Cafe\u0301"


def log_of(spark, plays):
    rows = [{"page": "NextSong", "ts": n, "userId": "u", "song": s, "artist": a} for n, (s, a) in enumerate(plays)]
    return spark.createDataFrame(rows, schemas.ACTIVITY_LOG)


def catalog_of(spark, records):
    rows = [{"song_id": i, "artist_id": "a", "title": t, "artist_name": a} for i, t, a in records]
    return spark.createDataFrame(rows, schemas.SONG_CATALOG)


def test_names_match_loosely_but_not_without_accents(spark):
    catalog = catalog_of(spark, [("1", COMPOSED, "Straße"), ("2", COMPOSED.upper(), "Strasse"), ("3", "Cafe", "Strasse")])
    plays = [
        (f" {DECOMPOSED} ", "STRASSE"),  # 1 and 2
        (COMPOSED, "Straße"),  # matches exactly, so it is not lost
        ("cafe", "strasse"),  # 3
        (None, "Strasse"),
        ("Cafe!", "Strasse"),
    ]
    got = recovery.recover_unmatched_plays(log_of(spark, plays), catalog).collect()
    found = sorted((round(r.start_time.timestamp() * 1000), r.song_id) for r in got)
    assert found == [(0, "1"), (0, "2"), (2, "3")]
    assert len({r.songplay_id for r in got}) == 3 and [r.user_id for r in got] == ["u"] * 3


def test_rejected_rows_take_those_that_refer_to_them_along(spark):
    at = dt.datetime(2020, 1, 1)
    tables = {
        "artists": [("a", "A", None, None, None), ("a", "A2", None, None, None), ("b", None, None, None, None)],
        "songs": [("s", "S", "a", 1, 1.0), ("t", "T", "b", 1, 1.0), ("v", "V", "a", 1 << 40, 1.0)],
        "users": [("u", "x" * 101, None, None, None), ("w", None, None, None, None), (None, None, None, None, None)],
        "time_table": [(at, 0, 1, 1, 1, 2020, 4)] * 2,
        "songplays": [
            (at, "w", None, 1, None, None, "s", "a", 1),
            (at, "w", None, 1, None, None, "t", "a", 2),
            (at, "u", None, 1, None, None, "s", "a", 3),
            (None, "w", None, 1, None, None, "s", "a", 4),
        ],
    }
    frames = {name: spark.createDataFrame(rows, schemas.WAREHOUSE[name]) for name, rows in tables.items()}
    split = database.split_for_database(frames, fresh_dir(spark, "test-database"))
    counts = {r.table_name: (r.rows_accepted, r.rows_rejected) for r in database.split_counts(split).collect()}
    assert counts == {"artists": (1, 2), "songs": (1, 2), "users": (1, 2), "time_table": (1, 1), "songplays": (1, 3)}
    rules = {r.songplay_id: r.broken_rule for r in split["songplays"].collect()}
    assert rules == {1: None, 2: "song_id: foreign_key", 3: "user_id: foreign_key", 4: "start_time: not_null"}
    empty = {name: df.limit(0) for name, df in frames.items()}
    split = database.split_for_database(empty, fresh_dir(spark, "test-database"))
    assert [tuple(r)[1:] for r in database.split_counts(split).collect()] == [(0, 0)] * 5


def test_tables_are_not_shuffled_to_set_few_rows_aside(spark, monkeypatch):
    plans, write = [], database.write_table

    def watched(df, path, **options):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return write(df, path, **options)

    monkeypatch.setattr(database, "write_table", watched)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        tables = jobs.loaded_warehouse(spark, data_dir("sf0.001"))
        few = database.split_counts(database.split_for_database(tables, fresh_dir(spark, "test-database"))).collect()
        assert len(plans) == 10 and not any("SortMergeJoin" in plan for plan in plans)
        monkeypatch.setattr(database, "SENT_ROWS", -1)
        many = database.split_counts(database.split_for_database(tables, fresh_dir(spark, "test-database"))).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert few == many


def test_a_daily_load_changes_all_tables_once(spark):
    folder = data_dir("odd")
    wh = jobs.attached_warehouse(spark, folder)
    log, catalog = jobs.activity_log(spark, folder), jobs.song_catalog(spark, folder)
    first = incremental.load_daily_batch(wh, catalog, log, "monday")
    assert len({path.split("/")[-3] for paths in wh.folders().values() for path in paths if wh.root in path}) == 1
    assert {name: df.count() for name, df in wh.tables().items()} == {name: after for name, (_, after) in first.items()}
    again = incremental.load_daily_batch(wh, catalog, log, "monday")
    assert again == {name: (after, after) for name, (_, after) in first.items()}
    ids = wh.table("songplays").select("songplay_id")
    assert ids.distinct().count() == ids.count()


def test_erased_users_leave_and_others_stay(spark):
    users = spark.createDataFrame([("12",), ("12 ",), ("",), (None,), ("12",)], "user_id string")
    gone = spark.createDataFrame([("12",)], "user_id string")
    out = fresh_dir(spark, "test-erased")
    assert erasure.erase_users({"users": (users, "user_id")}, gone, out).collect() == [("users", 2, 3)]
    left = spark.read.parquet(f"{out}/users")
    assert erasure.erase_users({"users": (left, "user_id")}, gone, f"{out}-again").collect() == [("users", 0, 3)]


def test_published_names_show_the_new_build_and_nothing_else_is_kept(spark):
    counts = jobs.publish_warehouse(spark, data_dir("odd")).collect()
    built = dict(jobs.build_warehouse(spark, data_dir("odd")).collect())
    assert {r.table_name: (r.row_count, r.stored_rows) for r in counts} == {n: (c, c) for n, c in built.items()}


def test_only_folders_of_this_run_are_removed(spark):
    root = tempfile.mkdtemp(prefix="removal-")
    other, mine = Warehouse(spark, root), Warehouse(spark, root)
    other.load("first", whole={"users": spark.createDataFrame([("1", "", "", "", "")], schemas.USERS)})
    theirs = other.folders()["users"]
    mine.load("second", whole={"users": mine.table("users")})
    assert mine.remove_replaced() == [] and set(theirs) < set(mine.stored("users"))
    assert other.remove_replaced(keep_seconds=3600) == []
    assert [f"file:{path}" for path in other.remove_replaced()] == theirs and mine.table("users").count() == 1


def test_a_large_table_is_not_shuffled_to_erase_a_few_users(spark):
    rows = spark.range(100).select(F.col("id").cast("string").alias("user_id"))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    # Every table counts as large.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        left = erasure.without_users(rows, "user_id", erasure._sent_if_few(rows.where("id < 3")))
        assert left.count() == 97
        assert "SortMergeJoin" not in left._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
