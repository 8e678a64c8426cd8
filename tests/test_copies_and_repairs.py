"""Archive, pseudonyms, merged songs, compared builds and repairs on small tables."""

from __future__ import annotations

import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from playmart import jobs, schemas
from playmart.plans import archive
from playmart.plans.archive import archive_events, read_archive
from playmart.plans.comparison import compare_builds, count_rows
from playmart.plans.pseudonyms import with_pseudonyms
from playmart.plans.repair import repair_warehouse
from playmart.plans.same_songs import main_song_ids, merge_duplicate_songs
from playmart.sources.warehouse import Warehouse
from tests.conftest import data_dir

SECRET = b"made up for this test"


def folder(name: str) -> str:
    return f"{tempfile.mkdtemp(prefix='copies-')}/{name}"


def bag(df) -> Counter:
    return Counter(tuple(r) for r in df.collect())


def test_archive_is_the_same_for_any_order_of_deliveries(spark):
    log = jobs.activity_log(spark, data_dir("odd"))
    whole, parts = folder("whole"), folder("parts")
    first = archive_events(log, whole)
    assert first.agg(F.sum(F.col("event_count") + F.col("repeat_count"))).first()[0] == log.count()
    late = F.coalesce(F.col("ts") % 3 == 0, F.lit(True))
    for delivery in (log.where(late), log.where(~late), log.where(late), log.limit(0)):
        archive_events(delivery, parts)
    events = bag(read_archive(spark, parts))
    assert events == bag(read_archive(spark, whole)) and set(events.values()) == {1}
    again = archive_events(log, whole)
    assert again.agg(F.sum("repeat_count")).first()[0] == log.count()
    assert bag(read_archive(spark, whole)) == events


def test_events_travel_once_to_the_archive(spark, monkeypatch):
    monkeypatch.setattr(archive, "TASK_EVENTS", 100)  # busy days are cut into parts
    delivered = jobs.activity_log(spark, data_dir("odd")).withColumn("event_day", F.to_date(F.lit("2018-11-01")))
    counts = delivered.groupBy("event_day").agg(F.count(F.lit(1)).alias("delivered")).checkpoint()
    stored = delivered.where("page = 'Home'")
    fresh = archive.new_events(delivered, stored, counts)
    assert fresh._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert bag(fresh) == bag(delivered.subtract(stored))


def test_a_day_of_the_archive_reads_only_its_folder(spark):
    path = folder("archive")
    archive_events(jobs.activity_log(spark, data_dir("odd")), path)
    day = read_archive(spark, path).where("event_day is not null").agg(F.min("event_day")).first()[0]
    plan = read_archive(spark, path).where(F.col("event_day") == day)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(event_day" in plan


def test_tokens_replace_users_and_hide_who_they_are(spark):
    rows = [("7", "Ada", 1), ("7 ", "Ada", 2), ("7", "Bo", 3), ("", "Cy", 4), (None, "Di", 5)]
    df = spark.createDataFrame(rows, "userId string, firstName string, n int")
    made = with_pseudonyms(df, "userId", SECRET)
    got = {r.n: r.userId for r in made.collect()}
    assert made.schema == df.schema and made.where("firstName is not null").count() == 0
    assert got[1] == got[3] != got[2] and got[4] == "" and got[5] is None
    assert all(len(got[n]) == 64 for n in (1, 2, 3))
    assert got == {r.n: r.userId for r in with_pseudonyms(df.repartition(3), "userId", SECRET).collect()}
    assert got[1] != with_pseudonyms(df, "userId", SECRET + b"!").first().userId
    plan = made._jdf.queryExecution().toString()
    assert SECRET.decode() not in plan and SECRET.hex() not in plan.lower()
    with pytest.raises(ValueError, match="secret"):
        with_pseudonyms(df, "userId", b"short")


def test_pseudonymized_log_keeps_everything_else(spark):
    log = jobs.activity_log(spark, data_dir("odd"))
    copy = jobs.pseudonymize_users(spark, data_dir("odd"), SECRET)
    hidden = ["userId", "firstName", "lastName", "location", "userAgent", "registration"]
    assert copy.columns == log.columns and bag(copy.drop(*hidden)) == bag(log.drop(*hidden))
    sizes = [Counter(r[0] for r in df.select("userId").collect()) for df in (log, copy)]
    assert sorted(sizes[0].values()) == sorted(sizes[1].values())


def catalog_of(spark, records):
    named = [(song, title, f"P-{song}", artist, None, None, None, 1.0, 2000, 1) for song, title, artist in records]
    return spark.createDataFrame(named, schemas.SONG_CATALOG)


def test_songs_are_the_same_through_any_chain_of_records(spark):
    records = [
        ("S5", "a", "x"), ("S4", "a", "x"), ("S4", "b", "x"), ("S3", "b", "x"), ("S3", "c", "x"), ("S9", "c", "x"),
        ("S1", "A", "x"), ("S2", None, "x"), ("S6", None, "x"), (None, "c", "x"), (None, "d", "x"), ("S7", "d", None),
    ]
    catalog = catalog_of(spark, records)
    assert dict(main_song_ids(catalog).collect()) == {
        "S5": "S3", "S4": "S3", "S3": "S3", "S9": "S3", "S1": "S1", "S2": "S2", "S6": "S6", "S7": "S7"
    }
    log = spark.createDataFrame(
        [{"page": page, "song": song, "artist": "x", "userId": "u"} for page, song in
         [("NextSong", "a"), ("NextSong", "a"), ("NextSong", "c"), ("NextSong", "d"), ("Home", "a"), ("NextSong", "A")]],
        schemas.ACTIVITY_LOG,
    )
    out = folder("songplays")
    plays = {r.song_id: r.play_count for r in merge_duplicate_songs(log, catalog, out).collect()}
    assert plays == {"S5": 3, "S4": 3, "S3": 3, "S9": 3, "S1": 1, "S2": 0, "S6": 0, "S7": 0}
    written = spark.read.parquet(out)
    assert Counter(r.song_id for r in written.collect()) == {"S3": 3, "S1": 1}
    assert {r.artist_id for r in written.where("song_id = 'S3'").collect()} == {"P-S3"}


def test_compared_builds_count_copies(spark):
    empty = {name: spark.createDataFrame([], schema) for name, schema in schemas.WAREHOUSE.items()}

    def users(*ids):
        return spark.createDataFrame([(i, None, "x", None, "free") for i in ids], schemas.USERS)

    def plays(*ids):
        return spark.createDataFrame([(None, "u", None, 1, None, None, "s", "a", i) for i in ids], schemas.SONGPLAYS)

    artists = [spark.createDataFrame([("a", "n", None, float("nan"), y)], schemas.ARTISTS) for y in (None, 1.0)]
    old = empty | {"users": users("1", "1", "1", "2", None), "songplays": plays(1, 2), "artists": artists[0]}
    new = empty | {"users": users("1", "3", None), "songplays": plays(9, 8, 7), "artists": artists[1].union(artists[0])}
    out = folder("changes")
    got = {r[0]: tuple(r)[1:] for r in compare_builds(old, new, out).collect()}
    assert got == {"artists": (1, 0, 1), "songs": (0, 0, 0), "users": (2, 3, 1), "time_table": (0, 0, 0), "songplays": (2, 0, 1)}
    differing = {(r.user_id, r.build, r.copies) for r in spark.read.parquet(f"{out}/users").collect()}
    assert differing == {("1", "old", 2), ("2", "old", 1), ("3", "new", 1)}
    swapped = {r[0]: tuple(r)[1:] for r in compare_builds(new, old, folder("swapped")).collect()}
    assert swapped == {name: (same, b, a) for name, (same, a, b) in got.items()}


def test_comparison_with_a_new_build_accounts_for_every_row(spark):
    d = data_dir("odd")
    got = {r.table_name: r for r in jobs.compare_warehouse_builds(spark, d).collect()}
    built = {r.table_name: r.row_count for r in jobs.build_warehouse(spark, d).collect()}
    for name, loaded in jobs.loaded_warehouse(spark, d).items():
        assert got[name].rows_same + got[name].rows_only_old == loaded.count()
        assert got[name].rows_same + got[name].rows_only_new == built[name]


def keys(df, column) -> list:
    return [r[0] for r in df.select(column).where(F.col(column).isNotNull()).collect()]


def test_repair_restores_what_the_feeds_know(spark):
    d = data_dir("odd")
    before, catalog, log = jobs.loaded_warehouse(spark, d), jobs.song_catalog(spark, d), jobs.activity_log(spark, d)
    wh = Warehouse(spark, folder("repaired"))
    got = {r.table_name: r for r in repair_warehouse(before, catalog, log, wh).collect()}
    songs, plays = before["songs"], before["songplays"]
    known_songs = dict(jobs.dim_songs(spark, d).select("song_id", "artist_id").collect())
    lost_songs = set(keys(plays, "song_id")) - set(keys(songs, "song_id"))
    referred = {
        "songs": (set(keys(plays, "song_id")), set(known_songs)),
        "users": (set(keys(plays, "user_id")), set(keys(jobs.dim_users(spark, d), "user_id"))),
        "time_table": (set(keys(plays, "start_time")), set(keys(plays, "start_time"))),
        "artists": (
            set(keys(plays, "artist_id")) | set(keys(songs, "artist_id"))
            | {known_songs[s] for s in lost_songs if known_songs.get(s)},
            set(keys(jobs.dim_artists(spark, d), "artist_id")),
        ),
    }
    for name, (wanted, known) in referred.items():
        key = schemas.PRIMARY_KEYS[name]
        held, lost = set(keys(before[name], key)), wanted - set(keys(before[name], key))
        expected = (before[name].count() - len(held), len(lost & known), len(held) + len(lost & known), len(lost - known))
        assert tuple(got[name])[1:] == expected, name
        assert sorted(keys(wh.table(name), key)) == sorted(held | (lost & known))
    assert tuple(got["songplays"])[1:] == (0, 0, plays.count(), 0)
    assert bag(wh.table("songplays")) == bag(plays)
    again = repair_warehouse(wh.tables(), catalog, log, Warehouse(spark, folder("again")))
    assert all((r.rows_removed, r.rows_added) == (0, 0) for r in again.collect())


def test_builds_are_compared_without_gathering_rows_before_the_shuffle(spark):
    # A partial aggregate would hold all rows of a task in memory, but one of very many copies is collapsed.
    old = spark.range(3000).select((F.col("id") % 1000).cast("string").alias("a"), F.lit(None).cast("int").alias("b"))
    counted = count_rows(old, old.where("a <> '7'"))
    assert {(r.a, r["_old"], r["_new"]) for r in counted.collect()} == {
        (str(n), 3, 0 if n == 7 else 3) for n in range(1000)
    }
    plan = counted._jdf.queryExecution().executedPlan().toString()
    final = plan[plan.index("Final Plan"):plan.index("Initial Plan")]
    assert "HashAggregate" in final and "HashAggregate" not in final[final.rindex("Exchange"):]
    hot = spark.range(20_000).select(F.lit("hot").alias("a"), F.lit(1).alias("b"))
    found = count_rows(old.unionAll(hot), hot).where("a = 'hot' or a = '8'").collect()
    assert sorted(tuple(r) for r in found) == [("8", None, 3, 0), ("hot", 1, 20_000, 20_000)]
