"""Incremental loads: merge a new feed batch into an existing warehouse.

The merge functions are pure DataFrame transforms.  The ``load_*`` functions
write the result into a ``Warehouse``: dimensions whose rows can change are
written anew, while new play facts and new time rows, which never change
existing rows, are added beside the old ones, once for each batch.

Key matching is null-safe (a null key equals a null key), which Spark plans as
an ordinary equi-join on the key plus its null flag.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.columns import millis_to_timestamp
from playmart.operators.keys import tasks_for, with_stable_ids
from playmart.plans.star import (
    dim_artists,
    dim_songs,
    dim_users,
    fact_rows,
    fact_songplays,
    filter_plays,
    time_rows,
)
from playmart.sources.warehouse import Warehouse


def _replace_keys(existing: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """Rows of ``existing`` whose key is absent from ``new`` (null-safe), then all of ``new``."""
    keys = new.select(F.col(key).alias("_k")).distinct()
    if tasks_for(existing.count()) > 1:
        # Only the keys are kept in memory then; the existing rows are not sorted.
        keys = keys.hint("shuffle_hash")
    kept = existing.join(keys, existing[key].eqNullSafe(keys["_k"]), "left_anti")
    return kept.select(*existing.columns).unionByName(new.select(*existing.columns))


def upsert_users(existing: DataFrame, log: DataFrame) -> DataFrame:
    """Users of the batch (latest play wins) replace every existing row of the same user_id."""
    return _replace_keys(existing, dim_users(log), "user_id")


def upsert_songs(existing: DataFrame, catalog: DataFrame) -> DataFrame:
    """Songs of the catalog feed replace every existing row of the same song_id."""
    return _replace_keys(existing, dim_songs(catalog), "song_id")


def upsert_artists(existing: DataFrame, catalog: DataFrame) -> DataFrame:
    """Artists of the catalog feed replace every existing row of the same artist_id."""
    return _replace_keys(existing, dim_artists(catalog), "artist_id")


def new_time_rows(existing: DataFrame, log: DataFrame) -> DataFrame:
    """Time rows for the batch's play instants that ``existing`` lacks (null-safe).

    Known and new instants are dealt out together, to tasks by their number, and each
    is looked at once, so no task sorts a share of them that grows with the warehouse.
    """
    known = existing.select("start_time", F.lit(True).alias("_known"))
    played = filter_plays(log).select(millis_to_timestamp("ts").alias("start_time"), F.lit(False).alias("_known"))
    instants = known.unionAll(played)
    tasks = tasks_for(instants.count())
    if tasks > 1:
        instants = instants.repartition(tasks, "start_time")
    fresh = instants.groupBy("start_time").agg(F.max("_known").alias("_known")).where(~F.col("_known"))
    return time_rows(fresh).select(*existing.columns)


def merge_time_dimension(existing: DataFrame, log: DataFrame) -> DataFrame:
    """Existing time rows unchanged, plus the batch's play instants they lack."""
    return existing.unionByName(new_time_rows(existing, log))


def max_songplay_id(songplays: DataFrame) -> int:
    """The highest songplay_id of a fact table (0 when empty)."""
    value = songplays.agg(F.max("songplay_id")).first()[0]
    return int(value or 0)


def new_songplays(existing: DataFrame, log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Fact rows of a log batch, with ids continuing after the existing maximum."""
    return fact_songplays(log, catalog, first_id=max_songplay_id(existing))


def append_songplays(existing: DataFrame, log: DataFrame, catalog: DataFrame) -> DataFrame:
    """The fact table after the batch: existing rows unchanged plus the new ones."""
    return existing.unionByName(new_songplays(existing, log, catalog))


# -- loads ----------------------------------------------------------------------


def load_facts(wh: Warehouse, rows: DataFrame, batch: str, about: int = 0) -> int:
    """Add fact rows, ``about`` so many, once for each batch, with ids above all that the table has; rows added."""
    if wh.has(batch):
        return 0
    numbered = with_stable_ids(rows, "songplay_id", start=wh.highest("songplays", "songplay_id"), about=about)
    return wh.load(batch, more={"songplays": numbered})["songplays"]


def load_songplays_batch(wh: Warehouse, log: DataFrame, catalog: DataFrame, batch_id: str) -> int:
    """Add the batch's play facts to the warehouse once; returns rows added."""
    return load_facts(wh, fact_rows(log, catalog), f"songplays/{batch_id}", filter_plays(log).count())


def load_time_batch(wh: Warehouse, log: DataFrame, batch_id: str) -> int:
    """Add the batch's new play instants to the time table once; returns rows added."""
    fresh = new_time_rows(wh.table("time_table"), log)
    return (wh.load(f"time_table/{batch_id}", more={"time_table": fresh}) or {"time_table": 0})["time_table"]


def load_users(wh: Warehouse, log: DataFrame) -> int:
    """Write the merged users table in place of the old one; returns its row count."""
    return wh.load(f"users/{uuid.uuid4()}", whole={"users": upsert_users(wh.table("users"), log)})["users"]


def load_songs(wh: Warehouse, catalog: DataFrame) -> int:
    """Write the merged songs table in place of the old one; returns its row count."""
    return wh.load(f"songs/{uuid.uuid4()}", whole={"songs": upsert_songs(wh.table("songs"), catalog)})["songs"]


def load_artists(wh: Warehouse, catalog: DataFrame) -> int:
    """Write the merged artists table in place of the old one; returns its row count."""
    return wh.load(f"artists/{uuid.uuid4()}", whole={"artists": upsert_artists(wh.table("artists"), catalog)})["artists"]


def load_daily_batch(wh: Warehouse, catalog: DataFrame, log: DataFrame, batch_id: str) -> dict[str, tuple[int, int]]:
    """Bring all five tables up to date with one batch of both feeds; rows before and after.

    Readers see no table changed or all five.  A stopped load can be started
    again, and a batch that is loaded already changes nothing.
    """
    old, before = wh.tables(), wh.row_counts()
    highest = wh.highest("songplays", "songplay_id")
    rows = wh.load(
        f"warehouse/{batch_id}",
        whole={
            "artists": upsert_artists(old["artists"], catalog),
            "songs": upsert_songs(old["songs"], catalog),
            "users": upsert_users(old["users"], log),
        },
        more={
            "time_table": new_time_rows(old["time_table"], log),
            "songplays": fact_songplays(log, catalog, first_id=highest),
        },
    )
    if rows is None:
        return {name: (count, count) for name, count in before.items()}
    added = ("time_table", "songplays")
    return {name: (count, rows[name] + (count if name in added else 0)) for name, count in before.items()}
