"""Monthly payouts to artists from the fees of paying listeners."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmart.functions.columns import calendar_parts


def artist_payouts(songplays: DataFrame, fee: float = 1.0) -> DataFrame:
    """What each artist gets per calendar month (UTC), with listeners and plays.

    Each user with plays as ``paid`` in a month brings one ``fee``, divided among the
    artists in proportion to the user's paid plays of them.  So a month's payouts add
    up to its paying listeners' fees, however much any of them plays.  Plays without
    a user, artist or time are left out.

    Plays are first counted per user and artist, before anything is shuffled, so
    neither a hit artist nor a very active listener weighs on one task.
    """
    parts = calendar_parts("start_time")
    counts = (
        songplays.where("level = 'paid' and user_id is not null and artist_id is not null and start_time is not null")
        .groupBy(parts["year"].alias("year"), parts["month"].alias("month"), "user_id", "artist_id")
        .agg(F.count(F.lit(1)).alias("plays"))
    )
    of_user = F.sum("plays").over(Window.partitionBy("year", "month", "user_id"))
    return (
        counts.withColumn("share", F.col("plays") / of_user)
        .groupBy("year", "month", "artist_id")
        .agg(
            (F.sum("share") * F.lit(float(fee))).alias("payout"),
            F.count(F.lit(1)).alias("listeners"),
            F.sum("plays").alias("play_count"),
        )
    )
