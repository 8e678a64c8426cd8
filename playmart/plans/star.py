"""From the two feeds to the five warehouse tables.

Every function takes and returns DataFrames, so the whole build is one set of lazy
plans that Catalyst can prune and push down.  Only the records of the feeds are
counted beforehand where the plan depends on them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart import schemas
from playmart.functions.columns import (
    calendar_parts,
    day_name,
    is_play,
    millis_to_timestamp,
    track_label,
    utc_date,
)
from playmart.operators.dedup import dedup_by_key
from playmart.operators.keys import tasks_for, with_stable_ids

# Catalogs with more records are looked up by hash instead of being sorted with the plays.
SORTED_RECORDS = 1 << 18


def filter_plays(log: DataFrame) -> DataFrame:
    """Play events only: ``page`` exactly ``NextSong``; every column unchanged.

    The equality is pushed into the file scan, so non-play rows are skipped
    by the Parquet reader wherever row-group statistics allow.
    """
    return log.where(is_play("page"))


def raw_plays(log: DataFrame) -> DataFrame:
    """Plays straight from the log, with reporting columns and no catalog join.

    Adds ``start_time`` (UTC, exact to the millisecond), ``play_day``, the
    ``track`` label (title, em dash, artist; null if either is null) and the
    English ``weekday`` name.
    """
    start = millis_to_timestamp("ts")
    return filter_plays(log).select(
        *log.columns,
        start.alias("start_time"),
        utc_date(start).alias("play_day"),
        track_label("song", "artist").alias("track"),
        day_name(start).alias("weekday"),
    )


def dim_artists(catalog: DataFrame) -> DataFrame:
    """One row per ``artist_id`` (null included), from the record with the lowest song_id.

    Remaining ties go to the lowest (name, location, latitude, longitude); null
    sorts first.  Values are copied unchanged.
    """
    projected = catalog.select(
        "artist_id",
        F.col("artist_name").alias("name"),
        F.col("artist_location").alias("location"),
        F.col("artist_latitude").alias("latitude"),
        F.col("artist_longitude").alias("longitude"),
        "song_id",
    )
    picked = dedup_by_key(
        projected,
        ["artist_id"],
        ["song_id", "name", "location", "latitude", "longitude"],
        about=catalog.count(),
    )
    return picked.select(*schemas.ARTISTS.names)


def dim_songs(catalog: DataFrame) -> DataFrame:
    """One row per ``song_id`` (null included): the lowest (title, artist_id, year, duration)."""
    projected = catalog.select(*schemas.SONGS.names)
    return dedup_by_key(
        projected, ["song_id"], ["title", "artist_id", "year", "duration"], about=catalog.count()
    )


def dim_users(log: DataFrame) -> DataFrame:
    """One row per user with a play, carrying the attributes of their latest play.

    Latest is the highest (ts, sessionId, itemInSession), then the highest
    (first_name, last_name, gender, level); null is lowest.  So a user who
    upgraded shows the level of their last play.  The empty string is a user
    id, and a null userId forms one row.
    """
    plays = filter_plays(log).select(
        F.col("userId").alias("user_id"),
        F.col("firstName").alias("first_name"),
        F.col("lastName").alias("last_name"),
        "gender",
        "level",
        "ts",
        "sessionId",
        "itemInSession",
    )
    latest = dedup_by_key(
        plays,
        ["user_id"],
        ["ts", "sessionId", "itemInSession", "first_name", "last_name", "gender", "level"],
        highest=True,
        about=plays.count(),
    )
    return latest.select(*schemas.USERS.names)


def time_rows(instants: DataFrame) -> DataFrame:
    """Time-dimension rows for a DataFrame of distinct ``start_time`` values."""
    parts = calendar_parts("start_time")
    return instants.select(
        "start_time", *[parts[c].alias(c) for c in schemas.TIME_TABLE.names[1:]]
    )


def play_instants(log: DataFrame) -> DataFrame:
    """Distinct play instants of the log (null included, once).

    Few plays share an instant, so those of a large log are compared only after the
    shuffle: before it, a task would keep all instants that it reads in memory.
    """
    instants = filter_plays(log).select(millis_to_timestamp("ts").alias("start_time"))
    tasks = tasks_for(instants.count())
    return (instants.repartition(tasks, "start_time") if tasks > 1 else instants).distinct()


def dim_time(log: DataFrame) -> DataFrame:
    """One row per distinct play instant with its six UTC calendar parts.

    Parts are derived once per distinct instant, after the ``distinct``.
    """
    return time_rows(play_instants(log))


def match_catalog(plays: DataFrame, catalog: DataFrame) -> DataFrame:
    """Plays paired with every catalog record of the same title and artist name.

    The comparison is byte for byte; a null on either side matches nothing.  A
    name pair repeated in the catalog repeats the play, as the fact requires.
    The join with a small catalog is left to Spark, which broadcasts it when its
    measured size allows.  With a large one both sides shuffle on the name pair, and
    a task keeps its part of the catalog in memory while the plays pass by, as there
    are many more of those.  Adaptive execution splits the partition of a hit song.
    """
    records = catalog.select(
        F.col("title").alias("_title"),
        F.col("artist_name").alias("_artist_name"),
        F.col("song_id").alias("_song_id"),
        F.col("artist_id").alias("_artist_id"),
    )
    if catalog.count() > SORTED_RECORDS:
        records = records.hint("shuffle_hash")
    cond = (plays["song"] == records["_title"]) & (plays["artist"] == records["_artist_name"])
    return plays.join(records, cond, "inner")


def fact_rows(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Fact columns (all but the id) for every (play, matching catalog record) pair."""
    matched = match_catalog(filter_plays(log), catalog)
    return matched.select(
        millis_to_timestamp("ts").alias("start_time"),
        F.col("userId").alias("user_id"),
        "level",
        F.col("sessionId").alias("session_id"),
        "location",
        F.col("userAgent").alias("user_agent"),
        F.col("_song_id").alias("song_id"),
        F.col("_artist_id").alias("artist_id"),
    )


def fact_songplays(log: DataFrame, catalog: DataFrame, *, first_id: int = 0) -> DataFrame:
    """Play facts: each play resolved to catalog ids, with the event's own attributes.

    ``songplay_id`` is unique, above ``first_id`` and a function of the row
    values, so a rebuild on the same input gives the same ids (see
    ``with_stable_ids``).
    """
    about = filter_plays(log).count()
    return with_stable_ids(fact_rows(log, catalog), "songplay_id", start=first_id, about=about)


def star_tables(catalog: DataFrame, log: DataFrame) -> dict[str, DataFrame]:
    """The five warehouse tables as lazy DataFrames, keyed by table name."""
    return {
        "artists": dim_artists(catalog),
        "songs": dim_songs(catalog),
        "users": dim_users(log),
        "time_table": dim_time(log),
        "songplays": fact_songplays(log, catalog),
    }
