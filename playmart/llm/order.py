"""Running totals over a hash-random order, without a global sort or a single task.

Every row has a 64-bit random key.  The top bits of the key name a slice of the
order, so slices are equal in size whatever the data, and the total of all
earlier slices comes from a table of one row per group and slice.  Only the
rows of one slice are ever sorted together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Slices per group, as a power of two.  It bounds the rows sorted together and
# has no influence on the totals.
SLICE_BITS = 12


def slice_of(key: Column, bits: int = SLICE_BITS) -> Column:
    """The slice of the order that holds ``key``; slices are in key order."""
    return F.shiftright(key, 64 - bits)


def slice_totals(df: DataFrame, group: str, part: str, value: Column) -> DataFrame:
    """One row per (group, slice): its ``total`` and ``before``, the sum of earlier slices."""
    earlier = (
        Window.partitionBy(group).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        df.groupBy(group, part)
        .agg(F.sum(value).alias("total"))
        .withColumn("before", F.coalesce(F.sum("total").over(earlier), F.lit(0)))
    )


def total_before(group: str, part: str, order: list[str], value: Column) -> Column:
    """Sum of ``value`` over the earlier rows of the same (group, slice)."""
    earlier = (
        Window.partitionBy(group, part)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.coalesce(F.sum(value).over(earlier), F.lit(0))
