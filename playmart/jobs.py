"""Runnable jobs: each takes a session and a data folder and returns a DataFrame.

The data folder holds one Parquet table per name: the feeds ``song_catalog``
and ``activity_log``, and an earlier warehouse as ``wh_artists``,
``wh_songs``, ``wh_users``, ``wh_time`` and ``wh_songplays``
(``<folder>/<name>.parquet``).  Jobs that write (builds, merges, streams) put
their output in a fresh folder under the cluster's shared folder and return a
DataFrame over what they wrote.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession

from playmart import schemas
from playmart.plans import (
    archive,
    autoplay,
    build,
    churn,
    comparison,
    dashboards,
    database,
    erasure,
    history,
    incremental,
    leaderboards,
    payouts,
    pseudonyms,
    quality,
    recommend,
    recovery,
    repair,
    reports,
    same_songs,
    star,
    wide,
)
from playmart.sources import feeds
from playmart.sources.storage import fresh_dir, read_if_exists
from playmart.sources.warehouse import Warehouse, publish_views, schema_mismatches
from playmart.sources.warehouse import create_warehouse_tables as declare_tables
from playmart.streaming import plays as streams

# Warehouse table name -> table name in a data folder.
LOADED_TABLES = {
    "artists": "wh_artists",
    "songs": "wh_songs",
    "users": "wh_users",
    "time_table": "wh_time",
    "songplays": "wh_songplays",
}


def table_path(data_dir, name: str) -> str:
    return f"{os.fspath(data_dir).rstrip('/')}/{name}.parquet"


def song_catalog(spark: SparkSession, data_dir) -> DataFrame:
    return feeds.read_song_catalog(spark, table_path(data_dir, "song_catalog"), "parquet")


def activity_log(spark: SparkSession, data_dir) -> DataFrame:
    return feeds.read_activity_log(spark, table_path(data_dir, "activity_log"), "parquet")


def loaded_warehouse(spark: SparkSession, data_dir) -> dict[str, DataFrame]:
    """The five loaded warehouse tables of a data folder, with declared schemas."""
    return {
        name: spark.read.schema(schemas.WAREHOUSE[name]).parquet(table_path(data_dir, stored))
        for name, stored in LOADED_TABLES.items()
    }


def _wh5(spark, data_dir):
    t = loaded_warehouse(spark, data_dir)
    return t["songplays"], t["users"], t["songs"], t["artists"], t["time_table"]


# -- feeds ------------------------------------------------------------------


def read_song_catalog(spark: SparkSession, data_dir) -> DataFrame:
    """The song catalog feed with its declared schema."""
    return song_catalog(spark, data_dir)


def read_activity_log(spark: SparkSession, data_dir) -> DataFrame:
    """The activity log feed with its declared schema."""
    return activity_log(spark, data_dir)


def filter_plays(spark: SparkSession, data_dir) -> DataFrame:
    """Play events of the activity log."""
    return star.filter_plays(activity_log(spark, data_dir))


def raw_plays(spark: SparkSession, data_dir) -> DataFrame:
    """Plays of the activity log with time and label columns."""
    return star.raw_plays(activity_log(spark, data_dir))


# -- star schema --------------------------------------------------------------


def dim_artists(spark: SparkSession, data_dir) -> DataFrame:
    """Artists dimension built from the song catalog."""
    return star.dim_artists(song_catalog(spark, data_dir))


def dim_songs(spark: SparkSession, data_dir) -> DataFrame:
    """Songs dimension built from the song catalog."""
    return star.dim_songs(song_catalog(spark, data_dir))


def dim_users(spark: SparkSession, data_dir) -> DataFrame:
    """Users dimension built from the activity log."""
    return star.dim_users(activity_log(spark, data_dir))


def dim_users_history(spark: SparkSession, data_dir) -> DataFrame:
    """Periods of unchanged attributes per user, built from the activity log."""
    return history.dim_users_history(activity_log(spark, data_dir))


def dim_time(spark: SparkSession, data_dir) -> DataFrame:
    """Time dimension built from the activity log."""
    return star.dim_time(activity_log(spark, data_dir))


def fact_songplays(spark: SparkSession, data_dir) -> DataFrame:
    """Play facts built from the activity log and the song catalog."""
    return star.fact_songplays(activity_log(spark, data_dir), song_catalog(spark, data_dir))


# -- joined views ---------------------------------------------------------------


def wide_plays(spark: SparkSession, data_dir) -> DataFrame:
    """The loaded fact joined to all four loaded dimensions."""
    return wide.wide_plays(*_wh5(spark, data_dir))


def listening_history(spark: SparkSession, data_dir) -> DataFrame:
    """Listening-history extract of the loaded warehouse."""
    t = loaded_warehouse(spark, data_dir)
    return wide.listening_history(t["songplays"], t["users"], t["songs"], t["artists"])


# -- leaderboards ------------------------------------------------------------------


def _ssa(spark, data_dir):
    t = loaded_warehouse(spark, data_dir)
    return t["songplays"], t["songs"], t["artists"]


def daily_track_plays(spark: SparkSession, data_dir) -> DataFrame:
    """Plays per day and track of the loaded warehouse."""
    return leaderboards.daily_track_plays(*_ssa(spark, data_dir))


def track_totals(spark: SparkSession, data_dir) -> DataFrame:
    """All-time plays per track of the loaded warehouse."""
    return leaderboards.track_totals(*_ssa(spark, data_dir))


def top_track_per_day(spark: SparkSession, data_dir) -> DataFrame:
    """Most played track of each day."""
    return leaderboards.top_track_per_day(*_ssa(spark, data_dir))


def top_track_per_week(spark: SparkSession, data_dir) -> DataFrame:
    """Most played track of each week, as the time dimension labels weeks."""
    t = loaded_warehouse(spark, data_dir)
    return leaderboards.top_track_per_week(t["songplays"], t["songs"], t["artists"], t["time_table"])


def top_track_per_week_iso(spark: SparkSession, data_dir) -> DataFrame:
    """Most played track of each ISO week, labelled by ISO year."""
    t = loaded_warehouse(spark, data_dir)
    return leaderboards.top_track_per_week_iso(
        t["songplays"], t["songs"], t["artists"], t["time_table"]
    )


def top_track_per_month(spark: SparkSession, data_dir) -> DataFrame:
    """Most played track of each calendar month."""
    t = loaded_warehouse(spark, data_dir)
    return leaderboards.top_track_per_month(t["songplays"], t["songs"], t["artists"], t["time_table"])


# -- reports --------------------------------------------------------------------------


def top_tracks(spark: SparkSession, data_dir) -> DataFrame:
    """Ten most played track labels of the loaded warehouse."""
    return reports.top_tracks(*_wh5(spark, data_dir))


def plays_per_day(spark: SparkSession, data_dir) -> DataFrame:
    """Plays per UTC day of the loaded warehouse."""
    return reports.plays_per_day(*_wh5(spark, data_dir))


def plays_per_user(spark: SparkSession, data_dir) -> DataFrame:
    """Plays per user display name of the loaded warehouse."""
    return reports.plays_per_user(*_wh5(spark, data_dir))


def plays_per_level(spark: SparkSession, data_dir) -> DataFrame:
    """Plays per level at play time of the loaded warehouse."""
    return reports.plays_per_level(*_wh5(spark, data_dir))


def plays_per_weekday(spark: SparkSession, data_dir) -> DataFrame:
    """Plays per weekday of the loaded warehouse, Monday first."""
    return reports.plays_per_weekday(*_wh5(spark, data_dir))


def plays_per_artist(spark: SparkSession, data_dir) -> DataFrame:
    """Plays per artist name of the loaded warehouse."""
    return reports.plays_per_artist(*_wh5(spark, data_dir))


def top_tracks_raw(spark: SparkSession, data_dir) -> DataFrame:
    """Ten most played track labels of the activity log."""
    return reports.top_tracks_raw(activity_log(spark, data_dir))


def approx_top_tracks(spark: SparkSession, data_dir) -> DataFrame:
    """Ten most played track labels of the activity log, from bounded summaries."""
    return reports.approx_top_tracks(activity_log(spark, data_dir))


def plays_per_day_raw(spark: SparkSession, data_dir) -> DataFrame:
    """Plays per UTC day of the activity log."""
    return reports.plays_per_day_raw(activity_log(spark, data_dir))


def plays_per_user_raw(spark: SparkSession, data_dir) -> DataFrame:
    """Plays per user display name of the activity log."""
    return reports.plays_per_user_raw(activity_log(spark, data_dir))


def plays_per_level_raw(spark: SparkSession, data_dir) -> DataFrame:
    """Plays per level of the activity log."""
    return reports.plays_per_level_raw(activity_log(spark, data_dir))


def plays_per_weekday_raw(spark: SparkSession, data_dir) -> DataFrame:
    """Plays per weekday of the activity log, Monday first."""
    return reports.plays_per_weekday_raw(activity_log(spark, data_dir))


def plays_per_artist_raw(spark: SparkSession, data_dir) -> DataFrame:
    """Plays per artist of the activity log."""
    return reports.plays_per_artist_raw(activity_log(spark, data_dir))


def recommend_tracks(spark: SparkSession, data_dir) -> DataFrame:
    """Ten unplayed songs per user, learned from the loaded play facts."""
    return recommend.recommend_tracks(loaded_warehouse(spark, data_dir)["songplays"])


def similar_artists(spark: SparkSession, data_dir) -> DataFrame:
    """Ten artists with the most similar listeners for each artist of the loaded fact."""
    return recommend.similar_artists(loaded_warehouse(spark, data_dir)["songplays"])


def next_songs(spark: SparkSession, data_dir) -> DataFrame:
    """Ten songs that most often follow each song in a session of the activity log."""
    return autoplay.next_songs(activity_log(spark, data_dir))


def artist_payouts(spark: SparkSession, data_dir) -> DataFrame:
    """Each artist's share of paying listeners' monthly fees, from the loaded fact."""
    return payouts.artist_payouts(loaded_warehouse(spark, data_dir)["songplays"])


def predict_churn(spark: SparkSession, data_dir) -> DataFrame:
    """How likely each listener of the loaded fact is to stop listening."""
    return churn.predict_churn(loaded_warehouse(spark, data_dir)["songplays"])


def genre_trends(spark: SparkSession, data_dir) -> DataFrame:
    """Plays per ISO week and genre of the loaded fact."""
    genres = spark.read.parquet(table_path(data_dir, "song_genres"))
    return reports.genre_trends(loaded_warehouse(spark, data_dir)["songplays"], genres)


def play_count_distribution(spark: SparkSession, data_dir) -> DataFrame:
    """How many users and artists of the loaded warehouse have each number of plays."""
    t = loaded_warehouse(spark, data_dir)
    five = (t["songplays"], t["users"], t["songs"], t["artists"], t["time_table"])
    users, artists = reports.plays_per_user(*five), reports.plays_per_artist(*five)
    return reports.play_count_distribution({"user": users, "artist": artists})


def weekly_active_users(spark: SparkSession, data_dir) -> DataFrame:
    """Distinct listeners and plays per ISO week and level of the loaded fact."""
    return reports.weekly_active_users(loaded_warehouse(spark, data_dir)["songplays"])


def session_lengths(spark: SparkSession, data_dir) -> DataFrame:
    """Plays and listening minutes per (user, session) of the activity log."""
    return reports.session_lengths(activity_log(spark, data_dir))


def artist_daily_listeners(spark: SparkSession, data_dir) -> DataFrame:
    """Distinct listeners and plays per UTC day and artist of the loaded fact."""
    return reports.artist_daily_listeners(loaded_warehouse(spark, data_dir)["songplays"])


def churned_users(spark: SparkSession, data_dir) -> DataFrame:
    """Users silent for over 30 days before the loaded fact's last play, with their last level."""
    return reports.churned_users(loaded_warehouse(spark, data_dir)["songplays"])


def listener_retention(spark: SparkSession, data_dir) -> DataFrame:
    """Weekly cohorts of new listeners and their activity in later weeks, from the loaded fact."""
    return reports.listener_retention(loaded_warehouse(spark, data_dir)["songplays"])


def upgrade_funnel(spark: SparkSession, data_dir) -> DataFrame:
    """Per ISO week, users who opened the Upgrade page, then submitted or played as paid."""
    return reports.upgrade_funnel(activity_log(spark, data_dir))


def cancellation_pages(spark: SparkSession, data_dir) -> DataFrame:
    """Pages seen in the sessions in which users cancelled, from the activity log."""
    return reports.cancellation_pages(activity_log(spark, data_dir))


def ad_exposure(spark: SparkSession, data_dir) -> DataFrame:
    """Adverts against plays per ISO week and level, from the activity log."""
    return reports.ad_exposure(activity_log(spark, data_dir))


def hourly_listening_profile(spark: SparkSession, data_dir) -> DataFrame:
    """Plays and listeners per UTC weekday and hour of day of the loaded fact."""
    return reports.hourly_listening_profile(loaded_warehouse(spark, data_dir)["songplays"])


def repeat_listens(spark: SparkSession, data_dir) -> DataFrame:
    """Plays, first plays of a (user, song) pair and repeats per ISO week of the loaded fact."""
    return reports.repeat_listens(loaded_warehouse(spark, data_dir)["songplays"])


def level_changes(spark: SparkSession, data_dir) -> DataFrame:
    """Upgrades and downgrades between consecutive plays of each user in the log."""
    return reports.level_changes(activity_log(spark, data_dir))


# -- quality ------------------------------------------------------------------------------


def table_row_counts(spark: SparkSession, data_dir) -> DataFrame:
    """Row count of each loaded warehouse table."""
    return quality.table_row_counts(loaded_warehouse(spark, data_dir))


def orphan_songplays(spark: SparkSession, data_dir) -> DataFrame:
    """Loaded play facts whose song is missing from the loaded songs."""
    t = loaded_warehouse(spark, data_dir)
    return quality.orphan_songplays(t["songplays"], t["songs"])


def check_primary_keys(spark: SparkSession, data_dir) -> DataFrame:
    """Primary-key audit of the loaded warehouse."""
    return quality.check_primary_keys(loaded_warehouse(spark, data_dir))


def check_not_null(spark: SparkSession, data_dir) -> DataFrame:
    """NOT NULL audit of the loaded warehouse."""
    return quality.check_not_null(loaded_warehouse(spark, data_dir))


def check_foreign_keys(spark: SparkSession, data_dir) -> DataFrame:
    """Reference audit of the loaded warehouse."""
    return quality.check_foreign_keys(loaded_warehouse(spark, data_dir))


def check_column_limits(spark: SparkSession, data_dir) -> DataFrame:
    """Length and 32-bit range audit of the loaded warehouse."""
    return quality.check_column_limits(loaded_warehouse(spark, data_dir))


def unmatched_plays(spark: SparkSession, data_dir) -> DataFrame:
    """Plays that find no catalog record, per song and artist."""
    return quality.unmatched_plays(activity_log(spark, data_dir), song_catalog(spark, data_dir))


def recover_unmatched_plays(spark: SparkSession, data_dir) -> DataFrame:
    """Play facts for plays that miss the catalog only through the writing of the names."""
    return recovery.recover_unmatched_plays(activity_log(spark, data_dir), song_catalog(spark, data_dir))


def artist_location_conflicts(spark: SparkSession, data_dir) -> DataFrame:
    """Catalog artists whose records disagree on location or coordinates."""
    return quality.artist_location_conflicts(song_catalog(spark, data_dir))


def catalog_name_collisions(spark: SparkSession, data_dir) -> DataFrame:
    """Catalog name pairs held by more than one record."""
    return quality.catalog_name_collisions(song_catalog(spark, data_dir))


def quarantine_log_rows(spark: SparkSession, data_dir) -> DataFrame:
    """Split the activity log into accepted and rejected rows; return the rejected ones.

    Both parts are written in one pass to a fresh folder; the accepted part is
    the input for a warehouse build.
    """
    log = activity_log(spark, data_dir)
    out = fresh_dir(spark, "log-triage")
    quality.write_triaged_log(log, out)
    return quality.read_triaged(log, out, "rejected")


def archive_activity_log(spark: SparkSession, data_dir) -> DataFrame:
    """Take the activity log into a fresh archive split by day; events and repeats per day."""
    return archive.archive_events(activity_log(spark, data_dir), fresh_dir(spark, "log-archive"))


def merge_duplicate_songs(spark: SparkSession, data_dir) -> DataFrame:
    """Write play facts with one id per song, however often the catalog lists it; ids and plays."""
    return same_songs.merge_duplicate_songs(
        activity_log(spark, data_dir), song_catalog(spark, data_dir), fresh_dir(spark, "merged-songplays")
    )


# -- builds and loads -------------------------------------------------------------------


def build_warehouse(spark: SparkSession, data_dir) -> DataFrame:
    """Full refresh from the two feeds into a fresh warehouse root; row counts."""
    root = fresh_dir(spark, "warehouse")
    return build.build_warehouse(
        spark, table_path(data_dir, "song_catalog"), table_path(data_dir, "activity_log"), root
    )


def resume_build_warehouse(spark: SparkSession, data_dir) -> DataFrame:
    """Restartable full refresh; a second run on the same inputs finishes or keeps the build."""
    root = fresh_dir(spark, "warehouse")
    song, log = table_path(data_dir, "song_catalog"), table_path(data_dir, "activity_log")
    build.resume_build_warehouse(spark, song, log, root)
    return build.resume_build_warehouse(spark, song, log, root)


def create_warehouse_tables(spark: SparkSession, data_dir) -> DataFrame:
    """Declare the five typed tables (twice, to show it is idempotent); column definitions.

    The loaded tables of ``data_dir`` are checked first: each must have every
    declared column with the declared type.
    """
    problems = [
        problem
        for name, stored in LOADED_TABLES.items()
        for problem in schema_mismatches(name, spark.read.parquet(table_path(data_dir, stored)).schema)
    ]
    if problems:
        raise ValueError("loaded tables differ from the declared schema: " + "; ".join(problems))
    location = fresh_dir(spark, "declared")
    database = "playmart_" + location.rsplit("-", 1)[-1][:12]
    declare_tables(spark, location, database)
    return declare_tables(spark, location, database)


def attached_warehouse(spark: SparkSession, data_dir) -> Warehouse:
    """A fresh warehouse root that builds on the loaded tables of ``data_dir``."""
    base = {name: table_path(data_dir, stored) for name, stored in LOADED_TABLES.items()}
    return Warehouse(spark, fresh_dir(spark, "warehouse"), base)


def incremental_load_songplays(spark: SparkSession, data_dir) -> DataFrame:
    """Append the activity log's facts to the loaded fact table, continuing its ids."""
    wh = attached_warehouse(spark, data_dir)
    log, catalog = activity_log(spark, data_dir), song_catalog(spark, data_dir)
    batch_id = build.input_fingerprint(
        spark, table_path(data_dir, "activity_log"), table_path(data_dir, "song_catalog")
    )
    incremental.load_songplays_batch(wh, log, catalog, batch_id)
    incremental.load_songplays_batch(wh, log, catalog, batch_id)
    return wh.table("songplays")


def upsert_users(spark: SparkSession, data_dir) -> DataFrame:
    """Merge the activity log's users into the loaded users table."""
    wh = attached_warehouse(spark, data_dir)
    incremental.load_users(wh, activity_log(spark, data_dir))
    return wh.table("users")


def merge_time_dimension(spark: SparkSession, data_dir) -> DataFrame:
    """Add the activity log's new play instants to the loaded time table (once per batch)."""
    wh = attached_warehouse(spark, data_dir)
    batch_id = build.input_fingerprint(spark, table_path(data_dir, "activity_log"))
    incremental.load_time_batch(wh, activity_log(spark, data_dir), batch_id)
    incremental.load_time_batch(wh, activity_log(spark, data_dir), batch_id)
    return wh.table("time_table")


def upsert_songs(spark: SparkSession, data_dir) -> DataFrame:
    """Merge the song catalog feed into the loaded songs table."""
    wh = attached_warehouse(spark, data_dir)
    incremental.load_songs(wh, song_catalog(spark, data_dir))
    return wh.table("songs")


def upsert_artists(spark: SparkSession, data_dir) -> DataFrame:
    """Merge the song catalog feed's artists into the loaded artists table."""
    wh = attached_warehouse(spark, data_dir)
    incremental.load_artists(wh, song_catalog(spark, data_dir))
    return wh.table("artists")


def daily_warehouse_load(spark: SparkSession, data_dir) -> DataFrame:
    """Merge both feeds into all five loaded tables at once; rows before and after."""
    wh = attached_warehouse(spark, data_dir)
    batch_id = build.input_fingerprint(
        spark, table_path(data_dir, "song_catalog"), table_path(data_dir, "activity_log")
    )
    counts = incremental.load_daily_batch(wh, song_catalog(spark, data_dir), activity_log(spark, data_dir), batch_id)
    return spark.createDataFrame(
        [(name, *rows) for name, rows in counts.items()], "table_name string, rows_before bigint, rows_after bigint"
    )


def erase_users(spark: SparkSession, data_dir) -> DataFrame:
    """Write the log, users and play facts without users who cancelled; rows removed and kept."""
    log, loaded = activity_log(spark, data_dir), loaded_warehouse(spark, data_dir)
    tables = {
        "activity_log": (log, "userId"),
        "users": (loaded["users"], "user_id"),
        "songplays": (loaded["songplays"], "user_id"),
    }
    return erasure.erase_users(tables, erasure.cancelled_users(log), fresh_dir(spark, "erased"))


def pseudonymize_users(spark: SparkSession, data_dir, secret: bytes | None = None) -> DataFrame:
    """Write the log, users and play facts with tokens instead of users; the new log.

    Copies made with the same secret can be joined on the user.  Without one, this
    copy gets a random secret that is then forgotten.
    """
    log, loaded = activity_log(spark, data_dir), loaded_warehouse(spark, data_dir)
    tables = {
        "activity_log": (log, "userId"),
        "users": (loaded["users"], "user_id"),
        "songplays": (loaded["songplays"], "user_id"),
    }
    out = fresh_dir(spark, "pseudonymized")
    pseudonyms.write_pseudonymized(tables, secret or secrets.token_bytes(32), out)
    return spark.read.schema(log.schema).parquet(f"{out}/activity_log")


def compare_warehouse_builds(spark: SparkSession, data_dir) -> DataFrame:
    """Rows that a new build from the feeds keeps, drops and adds against the loaded tables."""
    log, catalog = activity_log(spark, data_dir), song_catalog(spark, data_dir)
    # Play ids are not compared, so the facts need none.
    new = star.star_tables(catalog, log) | {"songplays": star.fact_rows(log, catalog)}
    return comparison.compare_builds(loaded_warehouse(spark, data_dir), new, fresh_dir(spark, "build-changes"))


def repair_warehouse(spark: SparkSession, data_dir) -> DataFrame:
    """Write the loaded tables with lost dimension rows restored and repeated ones dropped."""
    return repair.repair_warehouse(
        loaded_warehouse(spark, data_dir),
        song_catalog(spark, data_dir),
        activity_log(spark, data_dir),
        Warehouse(spark, fresh_dir(spark, "repaired")),
    )


def prepare_database_load(spark: SparkSession, data_dir) -> DataFrame:
    """Split the loaded tables into rows that a database accepts and rows that it rejects."""
    split = database.split_for_database(loaded_warehouse(spark, data_dir), fresh_dir(spark, "database"))
    return database.split_counts(split)


def publish_warehouse(spark: SparkSession, data_dir) -> DataFrame:
    """Publish the loaded tables, then a new build in their place; rows found and rows stored."""
    wh = Warehouse(spark, fresh_dir(spark, "published"))
    catalog_name = "playmart_" + wh.root.rsplit("-", 1)[-1][:12]
    wh.load("loaded tables", whole=loaded_warehouse(spark, data_dir))
    publish_views(wh, catalog_name)
    wh.load("new build", whole=star.star_tables(song_catalog(spark, data_dir), activity_log(spark, data_dir)))
    publish_views(wh, catalog_name)
    wh.remove_replaced()
    counts = [
        (name, spark.table(f"{catalog_name}.{name}").count(), spark.read.parquet(*wh.stored(name)).count())
        for name in schemas.TABLE_NAMES
    ]
    return spark.createDataFrame(counts, "table_name string, row_count bigint, stored_rows bigint")


# -- streams --------------------------------------------------------------------------------


def _log_stream(spark: SparkSession, data_dir):
    return streams.read_log_stream(spark, table_path(data_dir, "activity_log"))


def stream_songplays(spark: SparkSession, data_dir) -> DataFrame:
    """Play facts built by a stream over the activity log; the resulting table."""
    wh = Warehouse(spark, fresh_dir(spark, "stream-warehouse"))
    streams.start_songplays_stream(
        _log_stream(spark, data_dir), song_catalog(spark, data_dir), wh,
        fresh_dir(spark, "checkpoint-songplays"),
    )
    return wh.table_or_empty("songplays", schemas.SONGPLAYS)


def stream_daily_play_counts(spark: SparkSession, data_dir) -> DataFrame:
    """Plays per day and track kept current by a stream over the activity log."""
    wh = Warehouse(spark, fresh_dir(spark, "stream-warehouse"))
    streams.start_daily_play_counts_stream(
        _log_stream(spark, data_dir), wh, fresh_dir(spark, "checkpoint-daily")
    )
    return streams.daily_play_counts(wh)


def stream_user_levels(spark: SparkSession, data_dir) -> DataFrame:
    """Users dimension kept current by a stream over the activity log."""
    wh = Warehouse(spark, fresh_dir(spark, "stream-warehouse"))
    streams.start_user_levels_stream(
        _log_stream(spark, data_dir), wh, fresh_dir(spark, "checkpoint-users")
    )
    return streams.user_levels(wh)


def stream_hourly_plays_watermarked(spark: SparkSession, data_dir) -> DataFrame:
    """Plays per hour from a watermarked stream over the activity log."""
    wh = Warehouse(spark, fresh_dir(spark, "stream-warehouse"))
    streams.start_hourly_plays_stream(
        _log_stream(spark, data_dir), wh, fresh_dir(spark, "checkpoint-hourly")
    )
    return streams.hourly_plays(wh)


# -- report bundles -----------------------------------------------------------------------


def warehouse_if_present(spark: SparkSession, data_dir) -> dict[str, DataFrame] | None:
    """The loaded warehouse of ``data_dir`` if its fact table exists, else None."""
    if read_if_exists(spark, table_path(data_dir, "wh_songplays"), schemas.SONGPLAYS) is None:
        return None
    return loaded_warehouse(spark, data_dir)


def load_plays(spark: SparkSession, data_dir) -> DataFrame:
    """Wide warehouse plays when the warehouse exists, else raw plays of the log."""
    return dashboards.load_plays(warehouse_if_present(spark, data_dir), activity_log(spark, data_dir))


def chart_data_report(spark: SparkSession, data_dir) -> DataFrame:
    """The six chart aggregates, saved with their chart images in a fresh folder."""
    out = fresh_dir(spark, "charts")
    return dashboards.chart_data_report(
        warehouse_if_present(spark, data_dir), activity_log(spark, data_dir), out
    )


def leaderboard_report(spark: SparkSession, data_dir) -> DataFrame:
    """Print and return the four leaderboards of the loaded warehouse."""
    return dashboards.leaderboard_report(
        loaded_warehouse(spark, data_dir), fresh_dir(spark, "leaderboards")
    )


def warehouse_smoke_checks(spark: SparkSession, data_dir) -> DataFrame:
    """Row counts, orphan plays and per-user history sizes of the loaded warehouse."""
    return dashboards.warehouse_smoke_checks(loaded_warehouse(spark, data_dir))
