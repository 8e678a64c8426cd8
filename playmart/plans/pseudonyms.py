"""Copies of user data in which tokens stand for the users."""

from __future__ import annotations

import hashlib
import hmac
from collections.abc import Iterator, Mapping, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Columns that tell who a user is, beside the id.
IDENTIFYING = (
    "firstName", "lastName", "location", "userAgent", "registration", "first_name", "last_name", "user_agent",
)
SHORTEST_SECRET = 16


def token(secret: bytes, user: Column) -> Column:
    """A keyed hash (HMAC-SHA256, 64 hex digits) of each user id; null and empty ids stay.

    Equal ids have equal tokens.  Without the secret nobody can find the id of a
    token, not even by hashing every possible id.  The hash runs in Python on the
    distinct ids of each batch: as a built-in expression it would show the secret in
    query plans and in the logs that record them.
    """
    if len(secret) < SHORTEST_SECRET:
        raise ValueError(f"the secret needs at least {SHORTEST_SECRET} bytes")

    def tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for ids in batches:
            made = {u: hmac.new(secret, u.encode(), hashlib.sha256).hexdigest() for u in ids.dropna().unique() if u}
            yield ids.map(lambda u, made=made: made.get(u, u), na_action="ignore")

    return F.pandas_udf(tokens, "string")(user)


def with_pseudonyms(
    rows: DataFrame, user_column: str, secret: bytes, hidden: Sequence[str] = IDENTIFYING
) -> DataFrame:
    """``rows`` with tokens as user ids and the ``hidden`` columns set to null; all else unchanged."""
    changed = {f.name: F.lit(None).cast(f.dataType) for f in rows.schema if f.name in hidden}
    return rows.withColumns(changed | {user_column: token(secret, F.col(user_column))})


def write_pseudonymized(
    tables: Mapping[str, tuple[DataFrame, str]], secret: bytes, out: str, hidden: Sequence[str] = IDENTIFYING
) -> None:
    """Write each table, given with its user column, to ``<out>/<table>`` with pseudonyms.

    One secret serves all tables, so joins on the user and counts per user come out as
    before.  The secret itself is written nowhere.
    """
    for name, (rows, user_column) in tables.items():
        with_pseudonyms(rows, user_column, secret, hidden).write.parquet(f"{out}/{name}")
