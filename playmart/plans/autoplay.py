"""Songs that listeners play right after a song, for autoplay."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmart.operators.ranking import top_per_group
from playmart.plans.star import filter_plays

MILLIS_PER_DAY = 86_400_000


def followed_plays(log: DataFrame) -> DataFrame:
    """(song, artist, next_song, next_artist) for each play that another one follows in its session.

    Plays of a session are ordered by time, then by their number in the session.
    Repeated deliveries count once.  A session is put in order day by day, and the
    last play of a day is then linked to the first one of the session's next day, so
    a session that never ends is not sorted in one task.
    """
    day = [F.col("userId"), F.col("sessionId"), F.col("day")]
    plays = (
        filter_plays(log)
        .select("userId", "sessionId", "ts", "itemInSession", "song", "artist")
        .dropna(subset=["userId", "sessionId", "ts", "song", "artist"])
        .withColumn("day", F.floor(F.col("ts") / F.lit(MILLIS_PER_DAY)))
        .repartition(*day)
        .distinct()
    )
    order = ["ts", "itemInSession", "song", "artist"]
    names = F.struct("song", "artist")
    in_day = Window.partitionBy(*day).orderBy(*[F.col(c).asc_nulls_first() for c in order])
    within = plays.select(names.alias("play"), F.lead(names).over(in_day).alias("next"))
    # Structs compare field by field, with null lowest, as in the window above.
    ends = plays.groupBy(*day).agg(F.min(F.struct(*order)).alias("first"), F.max(F.struct(*order)).alias("last"))
    days = Window.partitionBy("userId", "sessionId").orderBy("day")
    first = F.struct(F.col("first.song").alias("song"), F.col("first.artist").alias("artist"))
    last = F.struct(F.col("last.song").alias("song"), F.col("last.artist").alias("artist"))
    across = ends.select(last.alias("play"), F.lead(first).over(days).alias("next"))
    return within.unionAll(across).where("next is not null").select(
        "play.song", "play.artist", F.col("next.song").alias("next_song"), F.col("next.artist").alias("next_artist")
    )


def next_songs(log: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` songs that most often follow each song, with how often they do.

    A song that follows itself is not offered.  Ties go to the lower names.
    """
    counts = (
        followed_plays(log)
        .where("song <> next_song or artist <> next_artist")
        .groupBy("song", "artist", "next_song", "next_artist")
        .agg(F.count(F.lit(1)).alias("follow_count"))
    )
    order = [F.col("follow_count").desc(), F.col("next_song"), F.col("next_artist")]
    ranked = top_per_group(counts, ["song", "artist"], order, top, rank="rank")
    return ranked.select("song", "artist", "rank", "next_song", "next_artist", "follow_count")
