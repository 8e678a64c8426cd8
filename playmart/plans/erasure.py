"""Erase users from the tables that hold their data."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.sources.storage import shared_dir
from playmart.sources.warehouse import write_table

# Up to so many users are sent to every task, so that the tables need no shuffle.
SENT_USERS = 1_000_000


def cancelled_users(log: DataFrame) -> DataFrame:
    """(user_id): users who confirmed a cancellation; null and empty ids are no users."""
    return log.where("page = 'Cancellation Confirmation' and userId <> ''").select(F.col("userId").alias("user_id")).distinct()


def _sent_if_few(users: DataFrame) -> DataFrame:
    """The same users, marked for a broadcast by their number.

    Spark would judge them by the size of the table they come from and shuffle all rows.
    """
    shared_dir(users.sparkSession)
    users = users.checkpoint()
    return F.broadcast(users) if users.count() <= SENT_USERS else users


def without_users(rows: DataFrame, column: str, users: DataFrame) -> DataFrame:
    """The rows whose ``column`` is not a user_id of ``users``; rows without an id stay."""
    return rows.join(users, rows[column] == users["user_id"], "left_anti")


def erase_users(tables: Mapping[str, tuple[DataFrame, str]], users: DataFrame, out: str) -> DataFrame:
    """Write each table without the rows of ``users`` to ``<out>/<table>``; count both parts.

    ``tables`` gives each table with the name of its user column; ``users`` has
    the ids to erase in ``user_id``.  Ids compare byte for byte, and rows without an
    id stay.  The new tables share no file with the old ones, which are the
    caller's to delete once the new ones are in use.
    """
    users = _sent_if_few(users)
    counts = []
    for name, (rows, column) in tables.items():
        kept = write_table(without_users(rows, column, users), f"{out}/{name}")
        counts.append((name, rows.count() - kept, kept))
    return users.sparkSession.createDataFrame(counts, "table_name string, rows_removed bigint, rows_kept bigint")
