"""Repair of a damaged warehouse: lost dimension rows restored, repeated ones dropped."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.operators.dedup import dedup_by_key
from playmart.plans.star import dim_artists, dim_songs, dim_users, time_rows
from playmart.schemas import PRIMARY_KEYS, TABLE_NAMES
from playmart.sources.warehouse import Warehouse


def _lost_keys(name: str, table: DataFrame, references: list[DataFrame]) -> DataFrame:
    """Distinct non-null keys that are referred to but missing from ``table``."""
    key = PRIMARY_KEYS[name]
    wanted = reduce(DataFrame.unionAll, [r.toDF(key) for r in references]).where(F.col(key).isNotNull()).distinct()
    return wanted.join(table.select(key), key, "left_anti")


def repair_warehouse(
    tables: Mapping[str, DataFrame], catalog: DataFrame, log: DataFrame, target: Warehouse
) -> DataFrame:
    """Write the repaired tables as one load of ``target``; count what changed in each.

    Of the rows of a dimension with equal keys the lowest stays; rows without a key go.
    Keys that facts or songs refer to and that the dimension lacks are restored from
    the feeds, and instants from their calendar.  Facts stay as they are.

    Returns (table_name, rows_removed, rows_added, row_count, unresolved), where
    ``unresolved`` counts the keys that the feeds lack too.  Repairing the result
    again changes nothing.
    """
    spark = log.sparkSession
    facts = tables["songplays"]
    lost, added = {}, {}

    def restore(name: str, references: list[DataFrame], source: DataFrame | None) -> None:
        # Checkpoints: the keys are used for the rows, for their references and for the counts.
        key = PRIMARY_KEYS[name]
        lost[name] = _lost_keys(name, tables[name], references).checkpoint()
        added[name] = time_rows(lost[name]) if source is None else source.join(lost[name], key, "left_semi")
        added[name] = added[name].select(*tables[name].columns)

    restore("songs", [facts.select("song_id")], dim_songs(catalog))
    added["songs"] = added["songs"].checkpoint()
    artists = [t.select("artist_id") for t in (facts, tables["songs"], added["songs"])]
    restore("artists", artists, dim_artists(catalog))
    restore("users", [facts.select("user_id")], dim_users(log))
    restore("time_table", [facts.select("start_time")], None)

    repaired = {"songplays": facts}
    for name, rows in added.items():
        key, table = PRIMARY_KEYS[name], tables[name]
        rest = [c for c in table.columns if c != key]
        repaired[name] = dedup_by_key(table.where(F.col(key).isNotNull()), [key], rest).unionAll(rows)
    written = target.load("repair", whole=repaired) or target.row_counts()

    counts = []
    for name in TABLE_NAMES:
        if name not in lost:
            counts.append((name, 0, 0, written[name], 0))
            continue
        before, kept = tables[name].agg(F.count(F.lit(1)), F.count_distinct(PRIMARY_KEYS[name])).first()
        restored = written[name] - kept
        counts.append((name, before - kept, restored, written[name], lost[name].count() - restored))
    return spark.createDataFrame(
        counts, "table_name string, rows_removed bigint, rows_added bigint, row_count bigint, unresolved bigint"
    )
