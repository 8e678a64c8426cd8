"""Joined views over the warehouse: the wide play table and the listening history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.columns import track_label, utc_date

# Column order of the wide play table.
WIDE_COLUMNS = (
    "start_time", "user_id", "level", "session_id", "location", "user_agent",
    "song_id", "artist_id", "songplay_id",
    "first_name", "last_name", "gender", "level_user",
    "title", "artist_id_song", "year", "duration",
    "name", "location_artist", "latitude", "longitude",
    "hour", "day", "week", "month", "year_time", "weekday",
    "play_day", "track",
)


def wide_plays(songplays, users, songs, artists, time_table) -> DataFrame:
    """The fact inner-joined to all four dimensions, for reporting.

    Joins are on equal non-null keys (the fact's own artist_id for artists);
    unmatched facts drop out and repeated dimension keys repeat the row.
    Dimension columns whose names clash with fact columns are renamed:
    ``level_user``, ``artist_id_song``, ``location_artist`` and ``year_time``,
    so ``year`` is the song's release year.  Adds ``play_day`` (UTC) and the
    ``track`` label.  Catalyst prunes every column a caller does not select.
    """
    u = users.select("user_id", "first_name", "last_name", "gender", F.col("level").alias("level_user"))
    s = songs.select(
        "song_id", "title", F.col("artist_id").alias("artist_id_song"), "year", "duration"
    )
    a = artists.select(
        "artist_id", "name", F.col("location").alias("location_artist"), "latitude", "longitude"
    )
    t = time_table.select(
        "start_time", "hour", "day", "week", "month", F.col("year").alias("year_time"), "weekday"
    )
    joined = songplays.join(u, "user_id").join(s, "song_id").join(a, "artist_id").join(t, "start_time")
    return joined.select(
        *WIDE_COLUMNS[:-2],
        utc_date("start_time").alias("play_day"),
        track_label("title", "name").alias("track"),
    )


def listening_history(songplays, users, songs, artists) -> DataFrame:
    """Who played which song by which artist when, for recommender training.

    Ordered by ``user_id`` compared as text (so '10' sorts before '2') and then
    by ``start_time``.  The global sort is range-partitioned on both columns, so
    one very active user spreads over several partitions.
    """
    u = users.select("user_id", "first_name", "last_name")
    s = songs.select("song_id", F.col("title").alias("song"))
    a = artists.select("artist_id", F.col("name").alias("artist"))
    joined = songplays.select("user_id", "song_id", "artist_id", "start_time").join(u, "user_id")
    joined = joined.join(s, "song_id").join(a, "artist_id")
    return joined.select(
        "user_id", "first_name", "last_name", "song", "artist", "start_time"
    ).orderBy(F.col("user_id").asc(), F.col("start_time").asc_nulls_last())
