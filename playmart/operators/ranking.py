"""Ranking building blocks: the first row(s) of each group, and counts by label."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_per_group(
    df: DataFrame, groups: Sequence[str], order: Sequence[Column], n: int = 1, rank: str | None = None
) -> DataFrame:
    """The first ``n`` rows of each group under ``order``, with their ``rank`` if it is named.

    The rank filter is a literal, so Spark plans a ``WindowGroupLimit`` on both
    sides of the shuffle: each map task forwards only its own top ``n`` rows per
    group, and a group with many candidate rows never reaches one task whole.
    """
    w = Window.partitionBy(*groups).orderBy(*order)
    ranked = df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= F.lit(n))
    return ranked.withColumnRenamed("_rank", rank) if rank else ranked.drop("_rank")


def count_by_label(
    df: DataFrame, label: str, *, weight: str | None = None, out: str = "play_count"
) -> DataFrame:
    """Rows (or summed ``weight``) per non-null ``label`` value.

    Null labels are left out.  The count is a partial aggregate, combined on the
    map side before the shuffle.
    """
    measure = F.sum(weight) if weight else F.count(F.lit(1))
    return (
        df.where(F.col(label).isNotNull())
        .groupBy(label)
        .agg(measure.cast("bigint").alias(out))
    )


def most_first(count: str, label: str) -> list[Column]:
    """Order by ``count`` descending, ties by ``label`` ascending."""
    return [F.col(count).desc(), F.col(label).asc_nulls_last()]
