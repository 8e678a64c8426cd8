"""Track leaderboards over the warehouse: per day, week, month and all time.

A play is counted once per joined row of the fact with ``songs`` (on the
fact's song_id) and ``artists`` (on the fact's artist_id), so a key repeated in
a dimension repeats the play, and tracks are grouped by (title, artist name):
namesake tracks of different ids merge.

The fact is first collapsed to (period, song_id, artist_id) with a count; only
those counts meet the dimensions.  A hit song is then a few rows per period
instead of millions of plays, and the joins move aggregates, not facts.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.functions.columns import iso_week_year, utc_date
from playmart.operators.ranking import top_per_group


def _dim_rows(dim: DataFrame, key: str, label: str, alias: str) -> DataFrame:
    """Key and label of each dimension row with a key; a repeated key repeats the play."""
    return dim.where(F.col(key).isNotNull()).select(key, F.col(label).alias(alias))


def track_counts(
    facts: DataFrame,
    songs: DataFrame,
    artists: DataFrame,
    periods: Mapping[str, Column],
    out: str = "play_count",
) -> DataFrame:
    """Joined-row counts per (period columns..., title, artist_name).

    ``facts`` must carry ``song_id`` and ``artist_id`` and whatever columns the
    ``periods`` expressions read.  Null period values are kept as groups.
    """
    names = list(periods)
    pre = (
        facts.where(F.col("song_id").isNotNull() & F.col("artist_id").isNotNull())
        .groupBy(*[expr.alias(n) for n, expr in periods.items()], "song_id", "artist_id")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    s = _dim_rows(songs, "song_id", "title", "title")
    a = _dim_rows(artists, "artist_id", "name", "artist_name")
    return (
        pre.join(s, "song_id")
        .join(a, "artist_id")
        .groupBy(*names, "title", "artist_name")
        .agg(F.sum("_n").cast("bigint").alias(out))
    )


def _winner_order(count: str) -> list[Column]:
    return [
        F.col(count).desc(),
        F.col("title").asc_nulls_last(),
        F.col("artist_name").asc_nulls_last(),
    ]


def _with_time(songplays: DataFrame, time_table: DataFrame, cols: list[str]) -> DataFrame:
    t = time_table.where(F.col("start_time").isNotNull()).select("start_time", *cols)
    return songplays.join(t, "start_time")


def daily_track_plays(songplays, songs, artists) -> DataFrame:
    """Plays per (UTC day, title, artist name); days without plays are absent."""
    return track_counts(songplays, songs, artists, {"play_day": utc_date("start_time")})


def track_totals(songplays, songs, artists) -> DataFrame:
    """All-time plays per (title, artist name), most played first; no limit."""
    totals = track_counts(songplays, songs, artists, {}, out="total_plays")
    return totals.orderBy(*_winner_order("total_plays"))


def all_boards(songplays, songs, artists, time_table) -> dict[str, DataFrame]:
    """The most played track per day, week and month, and all totals, as (period, title, artist_name, plays).

    Rows are those of the functions below.  The boards roll up two common
    aggregates, one by day and one by the time dimension's weeks and months, so
    the plays are read twice and not once for each board.
    """
    daily = daily_track_plays(songplays, songs, artists)
    calendar = ["year", "month", "week"]
    dated = track_counts(
        _with_time(songplays, time_table, calendar), songs, artists, {c: F.col(c) for c in calendar}
    )

    def rolled_up(counts: DataFrame, *periods: str) -> DataFrame:
        return counts.groupBy(*periods, "title", "artist_name").agg(F.sum("play_count").alias("play_count"))

    def best(counts: DataFrame, period: Column, *periods: str) -> DataFrame:
        first = top_per_group(counts, periods, _winner_order("play_count")).orderBy(*periods)
        return first.select(period.alias("period"), "title", "artist_name", F.col("play_count").alias("plays"))

    totals = rolled_up(daily).orderBy(*_winner_order("play_count"))
    return {
        "top_track_per_day": best(daily, F.col("play_day").cast("string"), "play_day"),
        "track_totals": totals.select(
            F.lit(None).cast("string").alias("period"), "title", "artist_name", F.col("play_count").alias("plays")
        ),
        "top_track_per_week": best(
            rolled_up(dated, "year", "week"), F.format_string("%d-W%02d", "year", "week"), "year", "week"
        ),
        "top_track_per_month": best(
            rolled_up(dated, "year", "month"), F.format_string("%d-%02d", "year", "month"), "year", "month"
        ),
    }


def top_track_per_day(songplays, songs, artists) -> DataFrame:
    """The most played track of each UTC day; ties to the lowest title, then artist."""
    daily = daily_track_plays(songplays, songs, artists)
    return top_per_group(daily, ["play_day"], _winner_order("play_count")).orderBy("play_day")


def top_track_per_week(songplays, songs, artists, time_table) -> DataFrame:
    """The most played track per (week, year) as the time dimension labels them.

    ``week`` is ISO and ``year`` the calendar year, so 2018-12-31 counts in
    (week 1, 2018).  Plays whose instant is missing from the time dimension
    drop out.
    """
    facts = _with_time(songplays, time_table, ["week", "year"])
    weekly = track_counts(
        facts, songs, artists, {"week": F.col("week"), "year": F.col("year")}, out="weekly_plays"
    )
    best = top_per_group(weekly, ["week", "year"], _winner_order("weekly_plays"))
    return best.select("week", "year", "title", "artist_name", "weekly_plays").orderBy("year", "week")


def top_track_per_week_iso(songplays, songs, artists, time_table) -> DataFrame:
    """The most played track per ISO week, labelled by ISO week-numbering year.

    Unlike ``top_track_per_week`` no week is split or merged at a year end:
    2018-12-31 belongs to week 1 of 2019.
    """
    facts = _with_time(songplays, time_table, ["week"])
    weekly = track_counts(
        facts,
        songs,
        artists,
        {"week": F.col("week"), "iso_year": iso_week_year("start_time")},
        out="weekly_plays",
    )
    best = top_per_group(weekly, ["week", "iso_year"], _winner_order("weekly_plays"))
    return best.select("week", "iso_year", "title", "artist_name", "weekly_plays").orderBy(
        "iso_year", "week"
    )


def top_track_per_month(songplays, songs, artists, time_table) -> DataFrame:
    """The most played track per (month, year) of the time dimension."""
    facts = _with_time(songplays, time_table, ["month", "year"])
    monthly = track_counts(
        facts, songs, artists, {"month": F.col("month"), "year": F.col("year")}, out="monthly_plays"
    )
    best = top_per_group(monthly, ["month", "year"], _winner_order("monthly_plays"))
    return best.select("month", "year", "title", "artist_name", "monthly_plays").orderBy(
        "year", "month"
    )
