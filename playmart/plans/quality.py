"""Data-quality checks over the warehouse and the feeds.

Parquet tables cannot enforce keys, NOT NULL, references or sizes, so each
declared constraint in ``playmart.schemas`` becomes an audit returning
``(table_name, column_name, rule, violations)``, with a row per rule even when
nothing is violated.  Every audit is one pass of partial aggregates per table;
reference checks first collapse the referring column to (value, rows), so a
hot value costs one row in the anti-join, not all its rows.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from playmart import schemas
from playmart.functions.columns import is_play
from playmart.plans.star import filter_plays
from playmart.sources.storage import read_if_exists
from playmart.sources.warehouse import write_table

AUDIT = StructType(
    [
        StructField("table_name", StringType()),
        StructField("column_name", StringType()),
        StructField("rule", StringType()),
        StructField("violations", LongType()),
    ]
)


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def _audit_rows(table: str, df: DataFrame, checks: list[tuple[str, str, Column]]) -> DataFrame:
    """One aggregate pass over ``df`` giving an audit row per (column, rule, count)."""
    agg = df.agg(*[expr.cast("bigint").alias(f"_c{i}") for i, (_, _, expr) in enumerate(checks)])
    rows = [
        F.struct(
            F.lit(table).alias("table_name"),
            F.lit(col).alias("column_name"),
            F.lit(rule).alias("rule"),
            F.coalesce(F.col(f"_c{i}"), F.lit(0)).cast("bigint").alias("violations"),
        )
        for i, (col, rule, _) in enumerate(checks)
    ]
    return agg.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def table_row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Row count of each warehouse table; repeated and all-null rows count, empty gives 0."""
    return _union(
        [
            tables[name].agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("table_name"), "row_count"
            )
            for name in schemas.TABLE_NAMES
        ]
    )


def orphan_songplays(songplays: DataFrame, songs: DataFrame) -> DataFrame:
    """Fact rows whose song_id has no row in ``songs`` (a null song_id counts).

    The fact is first reduced to (song_id, rows); the anti-join then handles one
    row per song, and a song repeated in ``songs`` still counts the play once.
    """
    per_song = songplays.groupBy("song_id").agg(F.count(F.lit(1)).alias("_n"))
    missing = per_song.join(songs.select("song_id"), "song_id", "left_anti")
    return missing.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("orphan_songplays"))


def check_primary_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Null keys plus surplus rows of repeated keys, per declared primary key.

    ``count(*) - count(DISTINCT key)`` is exactly that number, because the
    distinct count leaves nulls out.
    """
    frames = []
    for name in schemas.TABLE_NAMES:
        key = schemas.PRIMARY_KEYS[name]
        expr = F.count(F.lit(1)) - F.count_distinct(F.col(key))
        frames.append(_audit_rows(name, tables[name], [(key, "primary_key", expr)]))
    return _union(frames)


def check_not_null(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Null count of each column declared NOT NULL beyond the primary keys."""
    frames = []
    for name in schemas.TABLE_NAMES:
        cols = schemas.NOT_NULL[name]
        if cols:
            checks = [(c, "not_null", F.count_if(F.col(c).isNull())) for c in cols]
            frames.append(_audit_rows(name, tables[name], checks))
    return _union(frames)


def check_foreign_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Referring rows whose non-null value equals no value of the referenced column."""
    frames = []
    for table, col, ref_table, ref_col in schemas.FOREIGN_KEYS:
        per_value = (
            tables[table]
            .where(F.col(col).isNotNull())
            .groupBy(F.col(col).alias("_v"))
            .agg(F.count(F.lit(1)).alias("_n"))
        )
        referenced = tables[ref_table].select(F.col(ref_col).alias("_v"))
        missing = per_value.join(referenced, "_v", "left_anti")
        frames.append(
            missing.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("violations")).select(
                F.lit(table).alias("table_name"),
                F.lit(col).alias("column_name"),
                F.lit("foreign_key").alias("rule"),
                "violations",
            )
        )
    return _union(frames)


def check_column_limits(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Values longer than the declared length, and 32-bit columns out of range."""
    frames = []
    for name in schemas.TABLE_NAMES:
        checks = [
            (col, f"max_length_{n}", F.count_if(F.length(F.col(col)) > F.lit(n)))
            for table, col, n in schemas.MAX_LENGTHS
            if table == name
        ]
        checks += [
            (
                col,
                "int32_range",
                F.count_if(~F.col(col).between(schemas.INT32_MIN, schemas.INT32_MAX)),
            )
            for table, col in schemas.INT32_COLUMNS
            if table == name
        ]
        if checks:
            frames.append(_audit_rows(name, tables[name], checks))
    return _union(frames)


def unmatched_plays(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Plays with no catalog record of the same title and artist, per (song, artist).

    Byte-for-byte comparison; a play with a null song or artist never matches.
    Plays are counted per pair before the anti-join, so the join sees each
    pair once.
    """
    per_pair = filter_plays(log).groupBy("song", "artist").agg(
        F.count(F.lit(1)).alias("play_count")
    )
    names = catalog.select(F.col("title").alias("_t"), F.col("artist_name").alias("_a"))
    cond = (per_pair["song"] == names["_t"]) & (per_pair["artist"] == names["_a"])
    return per_pair.join(names, cond, "left_anti").select("song", "artist", "play_count")


def catalog_name_collisions(catalog: DataFrame) -> DataFrame:
    """(title, artist_name) pairs held by more than one catalog record.

    Each play of such a pair becomes several fact rows.  ``record_count``
    counts exact repeats too; ``song_id_count`` counts distinct non-null ids.
    """
    return (
        catalog.where(F.col("title").isNotNull() & F.col("artist_name").isNotNull())
        .groupBy("title", "artist_name")
        .agg(
            F.count(F.lit(1)).alias("record_count"),
            F.count_distinct("song_id").alias("song_id_count"),
        )
        .where(F.col("record_count") > 1)
    )


def artist_location_conflicts(catalog: DataFrame) -> DataFrame:
    """Catalog artists whose records disagree on location or on coordinates.

    One row per non-null artist_id with more than one distinct non-null
    location (an empty string counts as a value) or more than one distinct
    pair of non-null coordinates.  Such artists get one record's attributes in
    the artists dimension and lose the others.
    """
    coords = F.when(
        F.col("artist_latitude").isNotNull() & F.col("artist_longitude").isNotNull(),
        F.struct("artist_latitude", "artist_longitude"),
    )
    return (
        catalog.where(F.col("artist_id").isNotNull())
        .groupBy("artist_id")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count_distinct("artist_location").alias("locations"),
            F.count_distinct(coords).alias("coordinate_pairs"),
        )
        .where((F.col("locations") > 1) | (F.col("coordinate_pairs") > 1))
    )


# -- log triage ----------------------------------------------------------------

REASONS = (
    "null_ts",
    "null_page",
    "play_without_user",
    "play_without_session",
    "play_without_song",
)


def rejection_reason() -> Column:
    """Why a log row cannot enter the warehouse, or null if it can; first rule wins."""
    play = is_play("page")
    return (
        F.when(F.col("ts").isNull(), F.lit("null_ts"))
        .when(F.col("page").isNull(), F.lit("null_page"))
        .when(play & F.col("userId").isNull(), F.lit("play_without_user"))
        .when(play & F.col("sessionId").isNull(), F.lit("play_without_session"))
        .when(play & (F.col("song").isNull() | F.col("artist").isNull()), F.lit("play_without_song"))
    )


def triage_log(log: DataFrame) -> DataFrame:
    """Every log row with a ``reason`` column, null for accepted rows."""
    return log.withColumn("reason", rejection_reason())


def rejected_log_rows(log: DataFrame) -> DataFrame:
    """Rows set aside, with their reason; repeated rows are judged one by one."""
    return triage_log(log).where(F.col("reason").isNotNull())


def accepted_log_rows(log: DataFrame) -> DataFrame:
    """Rows that pass every rule, columns unchanged."""
    return triage_log(log).where(F.col("reason").isNull()).drop("reason")


def write_triaged_log(log: DataFrame, path: str) -> dict[str, int]:
    """Write accepted and rejected rows, each to a folder of its own.

    ``<path>/outcome=accepted`` holds the rows for the build and
    ``<path>/outcome=rejected`` the quarantine table, each readable on its own.
    The log is read once for each: one write into both folders would first sort
    all rows by outcome.  Returns the number of rows written.
    """
    judged = triage_log(log)
    parts = {"accepted": judged.where("reason is null"), "rejected": judged.where("reason is not null")}
    return {"rows": sum(write_table(rows, f"{path}/outcome={outcome}") for outcome, rows in parts.items())}


def read_triaged(log: DataFrame, path: str, outcome: str) -> DataFrame:
    """The accepted or rejected part written by ``write_triaged_log``."""
    schema = triage_log(log).schema
    df = read_if_exists(log.sparkSession, f"{path}/outcome={outcome}", schema)
    if df is None:
        df = log.sparkSession.createDataFrame([], schema)
    return df.drop("reason") if outcome == "accepted" else df
