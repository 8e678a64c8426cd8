"""Songs that the catalog lists several times, brought under one id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.columns import millis_to_timestamp
from playmart.operators.components import connected_components
from playmart.operators.keys import with_stable_ids
from playmart.plans.star import SORTED_RECORDS, dim_songs, filter_plays


def main_song_ids(catalog: DataFrame) -> DataFrame:
    """(song_id, main_song_id) for each song id of the catalog.

    Records are the same song if they share the id, or both title and artist name,
    also through other records.  The main id is the lowest of all their ids.
    """
    ids = catalog.select("song_id").where("song_id is not null").distinct()
    named = catalog.select("song_id", "title", "artist_name").dropna().distinct()
    # Linking every id of a name to the lowest one keeps links as few as records.
    lowest = named.groupBy("title", "artist_name").agg(F.min("song_id").alias("b"))
    links = named.join(lowest, ["title", "artist_name"]).select(F.col("song_id").alias("a"), "b")
    roots = connected_components(links).select(F.col("node").alias("song_id"), "root")
    return ids.join(roots, "song_id", "left").select("song_id", F.coalesce("root", "song_id").alias("main_song_id"))


def merged_songplays(log: DataFrame, catalog: DataFrame, main_ids: DataFrame) -> DataFrame:
    """Play facts with one row per play that matches a song, under its main id.

    The usual facts hold a play once for each catalog record with its names.  All
    those records are one song, so here each pair of names leads to one id, with
    the artist of that song's entry in the songs dimension.
    """
    songs = (
        catalog.select("song_id", "title", "artist_name").dropna().join(main_ids, "song_id")
        .groupBy("title", "artist_name").agg(F.min("main_song_id").alias("_song_id"))
    )
    artists = dim_songs(catalog).select(F.col("song_id").alias("_song_id"), F.col("artist_id").alias("_artist_id"))
    songs = songs.join(artists, "_song_id", "left")
    if catalog.count() > SORTED_RECORDS:
        songs = songs.hint("shuffle_hash")
    plays = filter_plays(log)
    matched = plays.join(songs, (plays["song"] == songs["title"]) & (plays["artist"] == songs["artist_name"]))
    facts = matched.select(
        millis_to_timestamp("ts").alias("start_time"),
        F.col("userId").alias("user_id"),
        "level",
        F.col("sessionId").alias("session_id"),
        "location",
        F.col("userAgent").alias("user_agent"),
        F.col("_song_id").alias("song_id"),
        F.col("_artist_id").alias("artist_id"),
    )
    return with_stable_ids(facts, "songplay_id", about=plays.count())


def merge_duplicate_songs(log: DataFrame, catalog: DataFrame, out: str) -> DataFrame:
    """Write the merged play facts to ``out``; return each song id with its main id and plays."""
    main_ids = main_song_ids(catalog).checkpoint()
    merged_songplays(log, catalog, main_ids).write.parquet(out)
    plays = (
        log.sparkSession.read.parquet(out)
        .groupBy(F.col("song_id").alias("main_song_id")).agg(F.count(F.lit(1)).alias("play_count"))
    )
    return main_ids.join(plays, "main_song_id", "left").select(
        "song_id", "main_song_id", F.coalesce("play_count", F.lit(0)).alias("play_count")
    )
