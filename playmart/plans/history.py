"""The users dimension with history: what each user's attributes were, and when."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmart.functions.columns import millis_to_timestamp
from playmart.plans.star import filter_plays

# Milliseconds of a user's time that are ordered together.
CHUNK_MS = 60_000


def with_previous(df: DataFrame, key: str, at: str, value: str, out: str, chunk: int = CHUNK_MS) -> DataFrame:
    """Append ``out``: the non-null ``value`` of the row before, per ``key`` in the order of ``at``.

    ``at`` is a whole number that no two rows of a key share.  Rows are ordered in
    chunks of ``at``; the first row of a chunk takes the last value of the chunk
    before it, from a table of one row per key and chunk.  So a key with very many
    rows is spread over many tasks.
    """
    cut = df.withColumn("_chunk", F.col(at) - F.pmod(F.col(at), F.lit(chunk)))
    inside = Window.partitionBy(key, "_chunk").orderBy(at)
    last = cut.groupBy(key, "_chunk").agg(F.max_by(value, at).alias("_last"))
    carried = last.select(
        F.col(key).alias("_of"),
        F.col("_chunk").alias("_in"),
        F.lag("_last").over(Window.partitionBy(key).orderBy("_chunk")).alias("_carried"),
    )
    rows = cut.withColumn("_within", F.lag(value).over(inside))
    return rows.join(carried, rows[key].eqNullSafe(carried["_of"]) & (rows["_chunk"] == carried["_in"])).select(
        *df.columns, F.coalesce("_within", "_carried").alias(out)
    )


def dim_users_history(log: DataFrame) -> DataFrame:
    """One row per period in which a user's name, gender and level stayed the same.

    A user's state at an instant is that of their play with the highest (session,
    item in session), then the highest state; null is lowest.  A period runs from
    the first play with a state to the first one with another; ``valid_to`` is
    null and ``is_current`` true for the last.  Plays without a time are left out;
    null is a user id like any other.  Repeated or late events change nothing.
    """
    state = F.struct(F.col("firstName").alias("first_name"), F.col("lastName").alias("last_name"), "gender", "level")
    instants = (
        filter_plays(log)
        .where(F.col("ts").isNotNull())
        .groupBy(F.col("userId").alias("user_id"), "ts")
        .agg(F.max(F.struct("sessionId", "itemInSession", state.alias("state"))).alias("_top"))
        .select("user_id", "ts", F.col("_top.state").alias("state"))
    )
    before = with_previous(instants, "user_id", "ts", "state", "_before")
    starts = before.where(F.col("_before").isNull() | (F.col("_before") != F.col("state")))
    # In the opposite order of time the previous period is the next one.
    backwards = starts.select("user_id", "ts", "state", (-F.col("ts")).alias("_back"))
    return with_previous(backwards, "user_id", "_back", "ts", "_next").select(
        "user_id",
        "state.*",
        millis_to_timestamp("ts").alias("valid_from"),
        millis_to_timestamp("_next").alias("valid_to"),
        F.col("_next").isNull().alias("is_current"),
    )
