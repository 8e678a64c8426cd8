"""Shuffle a table into shards whose contents can be computed from row numbers.

Rows get global numbers 0 .. n-1.  A Feistel network permutes the numbers, and
the permuted number p puts the row in shard ``p % shards`` at slot
``p // shards``.  Shard sizes differ by one row at most, slots have no gaps, and
the place of any row number can be computed without looking at the data.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.llm.order import slice_of, slice_totals, total_before

ROUNDS = 6
# The domain exceeds the row count by less than its square root, so a walk of
# this many steps fails to return with a probability below 2 ** -300.
MOST_WALKS = 64


def permuted(number: Column, n: int, seed: int) -> Column:
    """A pseudo-random permutation of 0 .. n-1, applied to ``number``.

    The network works on pairs (left, right) with left < a, right < b and
    a * b >= n.  Results of n or more are permuted again until they fall below
    n (cycle walking), which keeps the mapping one-to-one on 0 .. n-1.
    """
    a = max(1, math.isqrt(max(n - 1, 0)) + 1)
    b = max(1, -(-n // a))

    def one_round(state: Column, step: Column) -> Column:
        left, right = state["left"], state["right"]
        even = step % 2 == 0
        return F.struct(
            F.when(even, F.pmod(left + F.pmod(F.xxhash64(F.lit(seed), step, right), F.lit(a)), F.lit(a)))
            .otherwise(left)
            .alias("left"),
            F.when(even, right)
            .otherwise(F.pmod(right + F.pmod(F.xxhash64(F.lit(seed), step, left), F.lit(b)), F.lit(b)))
            .alias("right"),
        )

    def network(x: Column) -> Column:
        start = F.struct(
            (x % F.lit(a)).cast("bigint").alias("left"),
            F.floor(x / F.lit(a)).cast("bigint").alias("right"),
        )
        return F.aggregate(
            F.array(*[F.lit(i) for i in range(ROUNDS)]),
            start,
            one_round,
            lambda s: s["left"] + s["right"] * F.lit(a),
        )

    first = network(number.cast("bigint"))
    # A cycle leaves the spare numbers after visiting each of them once at most.
    walks = min(a * b - n, MOST_WALKS)
    if walks <= 0:
        return first
    return F.aggregate(
        F.array(*[F.lit(i) for i in range(walks)]),
        first,
        lambda x, _: F.when(x < F.lit(n), x).otherwise(network(x)),
    )


def assign_shards(
    rows: DataFrame, identity: list[str], shards: int = 24, seed: int = 7
) -> DataFrame:
    """Append ``shard`` (0 .. shards-1) and ``slot`` (0, 1, ... in each shard).

    Row numbers follow a hash of the ``identity`` columns, so the result
    depends on the rows only and not on files or partitions.  Rows equal in all
    of ``identity`` take neighbouring numbers in any order.  Nulls are values
    like any other, an empty table stays empty, and columns of ``rows`` named
    shard or slot are replaced.
    """
    kept = [c for c in rows.columns if c not in ("shard", "slot")]
    keyed = (
        rows.select(*kept)
        .withColumn("_key", F.xxhash64(F.lit(seed), *identity))
        .withColumn("_all", F.lit(0))
        .withColumn("_slice", slice_of(F.col("_key")))
    )
    one = F.lit(1).cast("bigint")
    # At most 2 ** SLICE_BITS rows: one for each slice.
    slices = slice_totals(keyed, "_all", "_slice", one).checkpoint()
    n = slices.agg(F.sum("total")).first()[0] or 0
    offsets = slices.select("_slice", F.col("before").alias("_before"))
    number = F.col("_before") + total_before("_all", "_slice", ["_key", *identity], one)
    return (
        keyed.join(F.broadcast(offsets), "_slice")
        .withColumn("_number", number)
        .withColumn("_place", permuted(F.col("_number"), n, seed))
        .select(
            *kept,
            (F.col("_place") % F.lit(shards)).cast("int").alias("shard"),
            F.floor(F.col("_place") / F.lit(shards)).cast("bigint").alias("slot"),
        )
    )
