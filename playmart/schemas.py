"""Declared schemas of the two feeds and the five warehouse tables.

Feeds are never schema-inferred: inference costs a full extra scan per read and
guesses wrong on all-null or quoted-number fields.  The warehouse constraints
(keys, NOT NULL columns, references and size limits) are kept here as data:
Parquet cannot enforce them, so the audits in ``playmart.plans.quality`` and
the table declarations in ``playmart.sources.warehouse`` are both driven from
these definitions.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, L, D, I, T = StringType(), LongType(), DoubleType(), IntegerType(), TimestampType()

# Song catalog feed: one record per song, artist attributes repeated inline.
SONG_CATALOG = _struct(
    ("song_id", S),
    ("title", S),
    ("artist_id", S),
    ("artist_name", S),
    ("artist_location", S),
    ("artist_latitude", D),
    ("artist_longitude", D),
    ("duration", D),
    ("year", L),
    ("num_songs", L),
)

# Activity log feed: one record per page event.  ``length`` and ``userId`` are
# text in the feed (a quoted number and quoted digits) and stay text.
ACTIVITY_LOG = _struct(
    ("artist", S),
    ("auth", S),
    ("firstName", S),
    ("gender", S),
    ("itemInSession", L),
    ("lastName", S),
    ("length", S),
    ("level", S),
    ("location", S),
    ("method", S),
    ("page", S),
    ("registration", L),
    ("sessionId", L),
    ("song", S),
    ("status", L),
    ("ts", L),
    ("userAgent", S),
    ("userId", S),
)

# Warehouse tables, columns in write order.
ARTISTS = _struct(
    ("artist_id", S), ("name", S), ("location", S), ("latitude", D), ("longitude", D)
)
SONGS = _struct(
    ("song_id", S), ("title", S), ("artist_id", S), ("year", L), ("duration", D)
)
USERS = _struct(
    ("user_id", S), ("first_name", S), ("last_name", S), ("gender", S), ("level", S)
)
TIME_TABLE = _struct(
    ("start_time", T),
    ("hour", I),
    ("day", I),
    ("week", I),
    ("month", I),
    ("year", I),
    ("weekday", I),
)
SONGPLAYS = _struct(
    ("start_time", T),
    ("user_id", S),
    ("level", S),
    ("session_id", L),
    ("location", S),
    ("user_agent", S),
    ("song_id", S),
    ("artist_id", S),
    ("songplay_id", L),
)

# The five warehouse tables in build order.
WAREHOUSE: dict[str, StructType] = {
    "artists": ARTISTS,
    "songs": SONGS,
    "users": USERS,
    "time_table": TIME_TABLE,
    "songplays": SONGPLAYS,
}
TABLE_NAMES: tuple[str, ...] = tuple(WAREHOUSE)

# Declared primary key of each table.
PRIMARY_KEYS: dict[str, str] = {
    "artists": "artist_id",
    "songs": "song_id",
    "users": "user_id",
    "time_table": "start_time",
    "songplays": "songplay_id",
}

# Columns declared NOT NULL in addition to the primary keys (fourteen).
NOT_NULL: dict[str, tuple[str, ...]] = {
    "artists": ("name",),
    "songs": ("title", "artist_id"),
    "users": (),
    "time_table": ("hour", "day", "week", "month", "year", "weekday"),
    "songplays": ("start_time", "user_id", "session_id", "song_id", "artist_id"),
}

# Declared references: (table, column) -> (referenced table, referenced column).
FOREIGN_KEYS: tuple[tuple[str, str, str, str], ...] = (
    ("songs", "artist_id", "artists", "artist_id"),
    ("songplays", "start_time", "time_table", "start_time"),
    ("songplays", "user_id", "users", "user_id"),
    ("songplays", "song_id", "songs", "song_id"),
    ("songplays", "artist_id", "artists", "artist_id"),
)

# Declared maximum string lengths, in characters.
MAX_LENGTHS: tuple[tuple[str, str, int], ...] = (
    ("artists", "artist_id", 64),
    ("artists", "name", 255),
    ("artists", "location", 255),
    ("songs", "song_id", 64),
    ("songs", "artist_id", 64),
    ("songs", "title", 255),
    ("users", "user_id", 64),
    ("users", "first_name", 100),
    ("users", "last_name", 100),
    ("users", "gender", 1),
    ("users", "level", 20),
    ("songplays", "user_id", 64),
    ("songplays", "song_id", 64),
    ("songplays", "artist_id", 64),
    ("songplays", "level", 20),
    ("songplays", "location", 255),
)

# Columns declared as 32-bit integers but stored as 64-bit.
INT32_COLUMNS: tuple[tuple[str, str], ...] = (
    ("songs", "year"),
    ("songplays", "session_id"),
)

INT32_MIN, INT32_MAX = -(2**31), 2**31 - 1


def not_null_columns(table: str) -> set[str]:
    """Every column of ``table`` that the schema declares NOT NULL, key included."""
    return {PRIMARY_KEYS[table], *NOT_NULL[table]}
