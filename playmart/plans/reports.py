"""Play reports: counts per day, track, user, level, weekday and artist.

Two inputs are supported.  *Warehouse* reports count the rows of the wide play
table (the fact inner-joined to all four dimensions, repeated dimension keys
repeating the row).  *Raw* reports count play events of the activity log
directly, with no catalog join.

Warehouse counts are computed without materialising the wide table.  The
fact is joined to the time and user dimensions and then collapsed once, to
(song, artist, labels) with the number of wide rows that each group stands for.
The remaining joins carry these groups, so a hit song or a very active user
is reduced to a handful of rows by map-side partial aggregation.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmart.functions.columns import (
    day_name,
    iso_week_year,
    millis_to_timestamp,
    track_label,
    user_label,
    utc_date,
    utc_hour,
    weekday_position,
)
from playmart.operators.ranking import count_by_label, most_first
from playmart.plans.star import raw_plays

# Summaries of frequent labels that meet in the last step.
_SUMMARIES = 64
_KEYS = ("user_id", "song_id", "artist_id", "start_time")


def _dim_rows(dim: DataFrame, key: str, labels: Sequence[str]) -> DataFrame:
    """The dimension's key and label columns, rows with a null key left out.

    Joining these rows as they are multiplies a fact row once per dimension
    row with its key, exactly as the wide table does.
    """
    return dim.where(F.col(key).isNotNull()).select(key, *labels)


def wide_play_counts(
    songplays: DataFrame,
    users: DataFrame,
    songs: DataFrame,
    artists: DataFrame,
    time_table: DataFrame,
    label: Column,
    name: str,
    *,
    fact_labels: Mapping[str, Column] | None = None,
    user_labels: Sequence[str] = (),
    song_labels: Sequence[str] = (),
    artist_labels: Sequence[str] = (),
) -> DataFrame:
    """Number of wide-play rows per non-null value of ``label``, as (``name``, play_count).

    ``label`` is an expression over the label columns: ``fact_labels`` are
    expressions over fact columns (for example the UTC day of
    ``start_time``), the other lists name dimension columns.
    """
    fact_labels = dict(fact_labels or {})
    f = songplays.where(
        F.col("user_id").isNotNull()
        & F.col("song_id").isNotNull()
        & F.col("artist_id").isNotNull()
        & F.col("start_time").isNotNull()
    ).select(*_KEYS, *[expr.alias(n) for n, expr in fact_labels.items()])
    fl = list(fact_labels)

    t = _dim_rows(time_table, "start_time", ())
    x = (
        f.join(t, "start_time")
        .join(_dim_rows(users, "user_id", user_labels), "user_id")
        .groupBy("song_id", "artist_id", *fl, *user_labels)
        .agg(F.count(F.lit(1)).alias("_w"))
        .join(_dim_rows(songs, "song_id", song_labels), "song_id")
    )
    return (
        x.join(_dim_rows(artists, "artist_id", artist_labels), "artist_id")
        .select(label.alias(name), "_w")
        .where(F.col(name).isNotNull())
        .groupBy(name)
        .agg(F.sum("_w").cast("bigint").alias("play_count"))
    )


def counts_by_all_labels(plays: DataFrame, labels: Mapping[str, Column]) -> DataFrame:
    """(chart, label, play_count): rows of ``plays`` per non-null value of each label, as text.

    ``labels`` gives an expression over ``plays`` for each chart.  The plays are read
    once for all of them and counted before the shuffle.
    """
    each = [F.struct(F.lit(name).alias("chart"), expr.cast("string").alias("label")) for name, expr in labels.items()]
    return (
        plays.select(F.inline(F.array(*each)))
        .where(F.col("label").isNotNull())
        .groupBy("chart", "label")
        .agg(F.count(F.lit(1)).alias("play_count"))
    )


# -- warehouse reports -------------------------------------------------------


def top_tracks(songplays, users, songs, artists, time_table, top_n: int = 10) -> DataFrame:
    """The ``top_n`` most played track labels (title — artist name); ties to the lower label."""
    per_track = wide_play_counts(
        songplays, users, songs, artists, time_table, track_label("title", "name"), "track",
        song_labels=["title"], artist_labels=["name"],
    )
    return per_track.orderBy(*most_first("play_count", "track")).limit(top_n)


def plays_per_day(songplays, users, songs, artists, time_table) -> DataFrame:
    """Wide-play rows per UTC day of ``start_time``, oldest day first."""
    return wide_play_counts(
        songplays, users, songs, artists, time_table, F.col("play_day"), "play_day",
        fact_labels={"play_day": utc_date("start_time")},
    ).orderBy("play_day")


def plays_per_user(songplays, users, songs, artists, time_table) -> DataFrame:
    """Wide-play rows per user display name (namesakes merge), most active first."""
    per_user = wide_play_counts(
        songplays, users, songs, artists, time_table, user_label("first_name", "last_name"), "user",
        user_labels=["first_name", "last_name"],
    )
    return per_user.orderBy(*most_first("play_count", "user"))


def plays_per_level(songplays, users, songs, artists, time_table) -> DataFrame:
    """Wide-play rows per subscription level at play time (the fact's level)."""
    return wide_play_counts(
        songplays, users, songs, artists, time_table, F.col("level"), "level",
        fact_labels={"level": F.col("level")},
    ).orderBy(*most_first("play_count", "level"))


def plays_per_weekday(songplays, users, songs, artists, time_table) -> DataFrame:
    """Wide-play rows per English day name of ``start_time``, Monday first."""
    return _by_weekday(
        wide_play_counts(
            songplays, users, songs, artists, time_table, F.col("weekday"), "weekday",
            fact_labels={"weekday": day_name("start_time")},
        )
    )


def plays_per_artist(songplays, users, songs, artists, time_table) -> DataFrame:
    """Wide-play rows per artist name (artist ids sharing a name merge), most played first."""
    per_artist = wide_play_counts(
        songplays, users, songs, artists, time_table, F.col("name"), "artist", artist_labels=["name"],
    )
    return per_artist.orderBy(*most_first("play_count", "artist"))


def _by_weekday(df: DataFrame) -> DataFrame:
    return df.orderBy(weekday_position("weekday"))


# -- raw reports (activity log, no catalog) ----------------------------------


def top_tracks_raw(log: DataFrame, top_n: int = 10) -> DataFrame:
    """The ``top_n`` most played song — artist labels of the log; unmatched plays count too."""
    per_track = count_by_label(raw_plays(log), "track")
    return per_track.orderBy(*most_first("play_count", "track")).limit(top_n)


def plays_per_day_raw(log: DataFrame) -> DataFrame:
    """Play events per UTC day of ``ts``, oldest day first."""
    return count_by_label(raw_plays(log), "play_day").orderBy("play_day")


def plays_per_user_raw(log: DataFrame) -> DataFrame:
    """Play events per firstName + lastName as carried by each event."""
    labelled = raw_plays(log).select(user_label("firstName", "lastName").alias("user"))
    return count_by_label(labelled, "user").orderBy(*most_first("play_count", "user"))


def plays_per_level_raw(log: DataFrame) -> DataFrame:
    """Play events per level value as stored."""
    return count_by_label(raw_plays(log), "level").orderBy(*most_first("play_count", "level"))


def plays_per_weekday_raw(log: DataFrame) -> DataFrame:
    """Play events per English day name of ``ts`` in UTC, Monday first."""
    return _by_weekday(count_by_label(raw_plays(log), "weekday"))


def plays_per_artist_raw(log: DataFrame) -> DataFrame:
    """Play events per artist value as stored."""
    return count_by_label(raw_plays(log), "artist").orderBy(*most_first("play_count", "artist"))


def approx_top_tracks(log: DataFrame, top_n: int = 10, tracked: int = 10_000) -> DataFrame:
    """The ``top_n`` most played song — artist labels of the log, from bounded summaries.

    A summary keeps ``tracked`` labels; its counts are off by at most 3.5 /
    ``tracked`` of all labelled plays.  Plays are summarised in groups of input
    partitions first, so the last step combines a fixed number of summaries.
    A log without labelled plays gives no rows.
    """
    labelled = raw_plays(log).select("track").where(F.col("track").isNotNull())
    groups = labelled.groupBy(F.pmod(F.spark_partition_id(), F.lit(_SUMMARIES))).agg(
        F.expr(f"approx_top_k_accumulate(track, {tracked})").alias("summary")
    )
    # Grouped by a constant, so that no summaries give no row instead of a null one.
    combined = groups.groupBy(F.lit("all").alias("all")).agg(F.expr(f"approx_top_k_combine(summary, {tracked})").alias("summary"))
    found = combined.select(F.explode(F.expr(f"approx_top_k_estimate(summary, {top_n})")).alias("f"))
    return found.select(F.col("f.item").alias("track"), F.col("f.count").alias("play_count")).orderBy(
        *most_first("play_count", "track")
    )


# -- listening activity ----------------------------------------------------------


def weekly_active_users(songplays: DataFrame) -> DataFrame:
    """Distinct listeners and plays per ISO week and level at play time, from the fact.

    Weeks are labelled by ISO week-numbering year.  Fact rows without a user
    are left out; a null level or instant forms its own group.  The distinct
    count runs as a partial aggregate on (week, level, user), so a very active
    user is one row per week before the shuffle.
    """
    facts = songplays.where(F.col("user_id").isNotNull())
    return (
        facts.groupBy(
            iso_week_year("start_time").alias("iso_year"),
            F.weekofyear(utc_date("start_time")).alias("week"),
            "level",
        )
        .agg(
            F.count_distinct("user_id").alias("active_users"),
            F.count(F.lit(1)).alias("plays"),
        )
        .orderBy(F.col("iso_year").asc_nulls_last(), F.col("week").asc_nulls_last(), "level")
    )


def session_lengths(log: DataFrame) -> DataFrame:
    """Plays and listening span of each (user, session) in the activity log.

    Session ids are reused by different users, so a session is keyed by both.
    ``listening_minutes`` runs from the first to the last play start (null
    when no play has a time).  Null ids form their own groups.
    """
    plays = raw_plays(log).select("userId", "sessionId", "ts", "start_time")
    return (
        plays.groupBy(F.col("userId").alias("user_id"), F.col("sessionId").alias("session_id"))
        .agg(
            F.count(F.lit(1)).alias("plays"),
            F.min("start_time").alias("first_play"),
            F.max("start_time").alias("last_play"),
            ((F.max("ts") - F.min("ts")) / F.lit(60000.0)).alias("listening_minutes"),
        )
    )



def artist_daily_listeners(songplays: DataFrame) -> DataFrame:
    """Distinct listeners and plays per (UTC day, artist_id) of the play facts.

    Fact rows without a user or an artist are left out.  The distinct count
    first collapses plays to (day, artist, user) on the map side, so a hit
    artist or a very active listener costs one row per day and task.
    """
    facts = songplays.where(F.col("user_id").isNotNull() & F.col("artist_id").isNotNull())
    return facts.groupBy(utc_date("start_time").alias("play_day"), "artist_id").agg(
        F.count_distinct("user_id").alias("listeners"),
        F.count(F.lit(1)).alias("plays"),
    )


def churned_users(songplays: DataFrame, inactive_days: int = 30) -> DataFrame:
    """Users whose last play is more than ``inactive_days`` before the fact's last play.

    Returns (user_id, last_play, level, days_inactive), ``level`` being the
    level at that last play (latest by start_time, then songplay_id).  The
    fact's last instant is one scalar; the per-user latest play is a partial
    ``max_by`` aggregate.
    """
    facts = songplays.where(F.col("user_id").isNotNull() & F.col("start_time").isNotNull())
    end = facts.agg(F.max("start_time")).first()[0]
    if end is None:
        return songplays.sparkSession.createDataFrame(
            [], "user_id string, last_play timestamp, level string, days_inactive int"
        )
    latest = facts.groupBy("user_id").agg(
        F.max_by(F.struct("start_time", "level"), F.struct("start_time", "songplay_id")).alias("_l")
    )
    end_day = F.lit(end).cast("timestamp")
    gap = F.datediff(utc_date(end_day), utc_date(F.col("_l.start_time")))
    return latest.select(
        "user_id",
        F.col("_l.start_time").alias("last_play"),
        F.col("_l.level").alias("level"),
        gap.alias("days_inactive"),
    ).where(F.col("days_inactive") > F.lit(inactive_days))


def listener_retention(songplays: DataFrame) -> DataFrame:
    """Weekly cohorts of new listeners and how many of them play in each later week.

    A user's cohort is the ISO week (Monday start, UTC) of their first play in
    the facts.  For every cohort and every week from it on in which at least
    one of its users plays: (cohort_week, weeks_after, active_users,
    cohort_users, retention), ``cohort_week`` being the Monday of the cohort's
    week.  Plays collapse to (user, week) before anything else, so the work
    after the first aggregate grows with users and weeks, not with plays.
    """
    facts = songplays.where(F.col("user_id").isNotNull() & F.col("start_time").isNotNull())
    active = facts.select(
        "user_id", F.date_trunc("week", utc_date("start_time").cast("timestamp")).cast("date").alias("week")
    ).distinct()
    cohorts = active.groupBy("user_id").agg(F.min("week").alias("cohort_week"))
    sizes = cohorts.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_users"))
    per_week = (
        active.join(cohorts, "user_id")
        .groupBy(
            "cohort_week",
            (F.datediff("week", "cohort_week") / F.lit(7)).cast("int").alias("weeks_after"),
        )
        .agg(F.count(F.lit(1)).alias("active_users"))
    )
    return per_week.join(sizes, "cohort_week").select(
        "cohort_week",
        "weeks_after",
        "active_users",
        "cohort_users",
        (F.col("active_users") / F.col("cohort_users")).alias("retention"),
    )


def play_count_distribution(counts: Mapping[str, DataFrame]) -> DataFrame:
    """Per subject and number of plays, how many labels have exactly that many.

    ``counts`` holds a table with ``play_count`` for each subject.
    """
    parts = [
        df.groupBy(F.lit(subject).alias("subject"), "play_count").agg(F.count(F.lit(1)).alias("members"))
        for subject, df in counts.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def genre_trends(songplays: DataFrame, genres: DataFrame) -> DataFrame:
    """Plays per ISO week and genre; a play counts once for each genre of its song.

    Plays are counted per week and song before they meet the genres, so a hit
    song joins as a few rows.  Plays of songs without a genre count under null.
    """
    start = F.col("start_time")
    weekly = songplays.groupBy(
        iso_week_year(start).alias("iso_year"), F.weekofyear(utc_date(start)).alias("week"), "song_id"
    ).agg(F.count(F.lit(1)).alias("_plays"))
    known = genres.where(F.col("genre").isNotNull()).select("song_id", "genre").distinct()
    return (
        weekly.join(known, "song_id", "left")
        .groupBy("iso_year", "week", "genre")
        .agg(F.sum("_plays").alias("play_count"))
    )


def upgrade_funnel(log: DataFrame) -> DataFrame:
    """Per ISO week, free users who opened the Upgrade page and what came of it.

    For each (iso_year, week) of an ``Upgrade`` page event at level ``free``:
    ``visitors`` is the number of distinct users with such an event that week;
    ``submitted`` how many of them have a ``Submit Upgrade`` event that follows;
    ``played_paid`` how many have a play at level ``paid`` that does.  An event
    is credited to the week of the user's latest visit before it, so one upgrade
    counts once.  Pages and levels compare exactly as stored; events without a
    user or time are left out.

    What follows a visit is reduced to the first and last event per user and
    week before it meets the visits: no visit week lies between the two but
    their own.
    """
    events = log.where(F.col("userId").isNotNull() & F.col("ts").isNotNull())
    start = millis_to_timestamp("ts")
    week = (iso_week_year(start).alias("iso_year"), F.weekofyear(utc_date(start)).alias("week"))
    visits = (
        events.where((F.col("page") == F.lit("Upgrade")) & (F.col("level") == F.lit("free")))
        .groupBy("userId", *week)
        .agg(F.min("ts").alias("_visit"))
    )
    submit = F.col("page") == F.lit("Submit Upgrade")
    paid_play = (F.col("page") == F.lit("NextSong")) & (F.col("level") == F.lit("paid"))
    outcomes = (
        events.where(submit | paid_play)
        .groupBy("userId", submit.alias("_submit"), *week)
        .agg(F.array(F.min("ts"), F.max("ts")).alias("_times"))
        .select("userId", "_submit", F.explode("_times").alias("_time"))
    )
    credited = (
        outcomes.join(visits, "userId")
        .where(F.col("_visit") < F.col("_time"))
        .groupBy("userId", "_submit", "_time")
        .agg(F.max("_visit").alias("_visit"))
        .groupBy("userId", "_visit")
        .agg(F.bool_or("_submit").alias("_submitted"), F.bool_or(~F.col("_submit")).alias("_played"))
    )
    return visits.join(credited, ["userId", "_visit"], "left").groupBy("iso_year", "week").agg(
        F.count(F.lit(1)).alias("visitors"),
        F.count_if("_submitted").alias("submitted"),
        F.count_if("_played").alias("played_paid"),
    )


def cancellation_pages(log: DataFrame) -> DataFrame:
    """What users did in the session in which they cancelled.

    A cancelling session is a (userId, sessionId) with a ``Cancellation
    Confirmation`` page event.  For every page seen in such sessions:
    ``events`` (rows, repeated events counted) and ``users`` (distinct users).
    Events without a user, session or page are left out.  Sessions are found
    by a partial aggregate and matched with a semi-join on (user, session),
    so no session's events are gathered in one place.
    """
    events = log.where(
        F.col("userId").isNotNull() & F.col("sessionId").isNotNull() & F.col("page").isNotNull()
    )
    cancelling = (
        events.where(F.col("page") == F.lit("Cancellation Confirmation"))
        .select("userId", "sessionId")
        .distinct()
    )
    inside = events.join(cancelling, ["userId", "sessionId"], "left_semi")
    return inside.groupBy("page").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("userId").alias("users")
    )


def ad_exposure(log: DataFrame) -> DataFrame:
    """Adverts against plays per ISO week (UTC) and level, from the activity log.

    ``adverts`` counts ``Roll Advert`` events, ``plays`` counts plays and
    ``listeners`` the distinct users with a play; ``adverts_per_play`` is null
    when a group has no plays.  Events without a time are left out; a null
    level forms its own group.  One aggregate with conditional counts.
    """
    events = log.where(F.col("ts").isNotNull())
    start = millis_to_timestamp("ts")
    play = F.col("page") == F.lit("NextSong")
    grouped = events.groupBy(
        iso_week_year(start).alias("iso_year"), F.weekofyear(utc_date(start)).alias("week"), "level"
    ).agg(
        F.count_if(F.col("page") == F.lit("Roll Advert")).alias("adverts"),
        F.count_if(play).alias("plays"),
        F.count_distinct(F.when(play, F.col("userId"))).alias("listeners"),
    )
    return grouped.withColumn(
        "adverts_per_play",
        F.when(F.col("plays") > 0, F.col("adverts") / F.col("plays")),
    )


def hourly_listening_profile(songplays: DataFrame) -> DataFrame:
    """Plays and distinct listeners per UTC weekday and hour of day, from the play facts.

    ``weekday`` is the English day name, ordered Monday first, then ``hour``
    0-23.  Fact rows without a time are left out.
    """
    facts = songplays.where(F.col("start_time").isNotNull())
    profile = facts.groupBy(
        day_name("start_time").alias("weekday"), utc_hour("start_time").alias("hour")
    ).agg(F.count(F.lit(1)).alias("plays"), F.count_distinct("user_id").alias("listeners"))
    return profile.orderBy(weekday_position("weekday"), "hour")


def repeat_listens(songplays: DataFrame) -> DataFrame:
    """Per ISO week (UTC): plays, first plays of a (user, song) pair, and repeats.

    Each (user_id, song_id) pair has exactly one first play, its lowest
    (start_time, songplay_id); every other play of the pair is a repeat.  The
    first plays come from a partially aggregated ``min`` per pair, so a user
    replaying one song endlessly is one row per task, and no window orders a
    pair's plays.  Fact rows without a user, song or time are left out.
    """
    facts = songplays.where(
        F.col("user_id").isNotNull() & F.col("song_id").isNotNull() & F.col("start_time").isNotNull()
    )

    def week_of(ts):
        return [iso_week_year(ts).alias("iso_year"), F.weekofyear(utc_date(ts)).alias("week")]

    plays = facts.groupBy(*week_of("start_time")).agg(F.count(F.lit(1)).alias("plays"))
    firsts = (
        facts.groupBy("user_id", "song_id")
        .agg(F.min(F.struct("start_time", "songplay_id")).alias("_first"))
        .groupBy(*week_of(F.col("_first.start_time")))
        .agg(F.count(F.lit(1)).alias("first_plays"))
    )
    joined = plays.join(firsts, ["iso_year", "week"], "left").fillna(0, ["first_plays"])
    return joined.select(
        "iso_year",
        "week",
        "plays",
        "first_plays",
        (F.col("plays") - F.col("first_plays")).alias("repeat_plays"),
        ((F.col("plays") - F.col("first_plays")) / F.col("plays")).alias("repeat_share"),
    )


def level_changes(log: DataFrame, chunk_ms: int = 60_000) -> DataFrame:
    """Each user's changes of subscription level between consecutive plays.

    Plays with a user, a time and a level are ordered per user by (ts,
    sessionId, itemInSession, level), nulls first; a row is reported where a
    play's level differs from the previous play's: (user_id, changed_at,
    from_level, to_level).

    A plain window per user would put a very active user on one task, so:
    exact copies are collapsed first (a repeated play never changes the
    level), each user's plays are cut into chunks of ``chunk_ms`` of time, the
    predecessor inside a chunk comes from a window on (user, chunk), and the
    first play of a chunk takes the last level of the user's previous chunk,
    from a table with one row per (user, chunk).  That table grows with the
    time span, not with the number of plays.
    """
    order = ["ts", "sessionId", "itemInSession", "level"]
    plays = (
        filter_plays_with_level(log)
        .select(F.col("userId").alias("user_id"), *order)
        .distinct()
        .withColumn("_chunk", F.floor(F.col("ts") / F.lit(chunk_ms)))
    )
    sort = [F.col(c).asc_nulls_first() for c in order]
    run = Window.partitionBy("user_id", "_chunk").orderBy(*sort)
    within = plays.withColumn("_prev", F.lag("level").over(run)).withColumn(
        "_first", F.row_number().over(run) == 1
    )
    key = F.struct(*[F.col(c) for c in order])
    chunks = plays.groupBy("user_id", "_chunk").agg(F.max_by("level", key).alias("_last"))
    chunks = chunks.withColumn(
        "_before", F.lag("_last").over(Window.partitionBy("user_id").orderBy("_chunk"))
    ).select("user_id", "_chunk", "_before")

    stitched = within.join(chunks, ["user_id", "_chunk"]).withColumn(
        "from_level", F.when(F.col("_first"), F.col("_before")).otherwise(F.col("_prev"))
    )
    return stitched.where(
        F.col("from_level").isNotNull() & (F.col("from_level") != F.col("level"))
    ).select(
        "user_id",
        millis_to_timestamp("ts").alias("changed_at"),
        "from_level",
        F.col("level").alias("to_level"),
    )


def filter_plays_with_level(log: DataFrame) -> DataFrame:
    """Plays that have a user, a time and a level."""
    return raw_plays(log).where(
        F.col("userId").isNotNull() & F.col("ts").isNotNull() & F.col("level").isNotNull()
    )
