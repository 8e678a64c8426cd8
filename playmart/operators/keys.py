"""Row numbering without a single task: dense ids by value, and exact ranks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmart.sources.storage import shared_dir

# Ids are dealt out to this many hash buckets.  It is part of what an id means, so
# it is a constant and not a setting.
ID_BUCKETS = 1 << 16
# Copies of one row are numbered in groups of at most this many.
_COPIES = 1 << 14
# Rows that may have more copies than that are found with this many counters.
_COUNTERS = 1 << 18
# Rows that a task sorts to number them, about.
_TASK_ROWS = 1 << 18


def shuffle_partitions(df: DataFrame) -> int:
    """The session's shuffle partition count, used as a default bucket count."""
    value = df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")
    try:
        return max(1, int(value))
    except ValueError:
        return 200


def tasks_for(rows: int) -> int:
    """How many tasks ``rows`` rows are divided among, so that none sorts a share that grows with them."""
    return -(-rows // _TASK_ROWS)


def split_by_copies(df: DataFrame, cols: list[str]) -> tuple[DataFrame, DataFrame]:
    """The rows of ``df`` with few copies in ``cols``, and those that may have many.

    All copies of a row are in the same part.  Rows with more than ``_COPIES`` copies
    are in the second, which is usually empty.  It is worth collapsing before a
    shuffle; the first is not, as a task would then hold all its rows in memory.
    Rows are counted by hash with a fixed number of counters, so ``df`` is read
    twice, but few bytes are kept or sent for that.
    """
    counter = F.pmod(F.xxhash64(*cols), F.lit(_COUNTERS))
    counted = df.select(counter.alias("_counter")).groupBy("_counter").agg(F.count(F.lit(1)).alias("_rows"))
    crowded = F.broadcast(counted.where(F.col("_rows") > _COPIES).select("_counter"))
    rows = df.withColumn("_counter", counter)
    few, many = (rows.join(crowded, "_counter", how).select(*df.columns) for how in ("left_anti", "left_semi"))
    return few, many


def with_stable_ids(df: DataFrame, id_col: str, *, start: int = 0, about: int = 0) -> DataFrame:
    """Append ``id_col``: unique ids above ``start`` that depend on the row values only.

    Rerunning on the same rows gives the same ids under any partitioning and any
    session setting.  Rows are hashed into a fixed number of buckets and
    numbered inside them; the n-th row (from 0) of bucket b gets the id
    ``start + n * ID_BUCKETS + b + 1``, so no bucket needs to know another's
    size.  Ids have gaps.

    Rows with very many exact copies are counted first, with a partial aggregate,
    and dealt out in groups that go to different buckets, so a row repeated millions
    of times neither travels as often nor ends up in one task.  All other rows go
    straight to their bucket.

    ``about`` is roughly how many rows there are.  If they are many, they are dealt out to
    tasks by their number, so no task sorts a share that grows with ``df``.  Partitions
    that Spark merges by their packed size could hold any number of similar rows.
    """
    cols = list(df.columns)
    few, many = split_by_copies(df, cols)
    group_size = F.lit(_COPIES)
    single = few.select(*cols, F.lit(0).cast("bigint").alias("_group"), F.lit(1).cast("bigint").alias("_n"))
    counted = (
        many.groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("_copies"))
        .withColumn("_group", F.explode(F.expr(f"sequence(0L, (_copies - 1) div {_COPIES})")))
        .select(*cols, "_group", F.least(group_size, F.col("_copies") - F.col("_group") * group_size).alias("_n"))
    )
    groups = (
        single.unionAll(counted)
        .withColumn("_hash", F.xxhash64(*cols))
        .withColumn("_bucket", F.pmod(F.pmod("_hash", F.lit(ID_BUCKETS)) + F.col("_group"), F.lit(ID_BUCKETS)))
    )
    tasks = min(tasks_for(about), ID_BUCKETS)
    if tasks > 1:
        groups = groups.repartition(tasks, "_bucket")
    # The 64-bit row hash leads the order so that the sort compares one long
    # prefix; the columns only decide between rows whose hashes collide.
    in_bucket = Window.partitionBy("_bucket").orderBy(
        F.col("_hash"), *[F.col(c).asc_nulls_first() for c in cols], F.col("_group")
    ).rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("_n").over(in_bucket), F.lit(0))
    numbered = groups.withColumn("_before", before)
    place = F.explode(F.sequence(F.col("_before"), F.col("_before") + F.col("_n") - 1))
    first = F.lit(start + 1) + F.col("_bucket")
    return numbered.select(*cols, "_bucket", place.alias("_place")).select(
        *cols, (first + F.col("_place") * F.lit(ID_BUCKETS)).cast("bigint").alias(id_col)
    )


def with_rank(
    df: DataFrame, order: list, rank_col: str, *, partitions: int | None = None
) -> DataFrame:
    """Append ``rank_col``: the 1-based position of each row in ``order``, exactly.

    ``order`` must be a total order (end it with a unique column).  Rows are
    range-partitioned on ``order``, so partition k holds a contiguous slice of
    the order; the partitioned rows are checkpointed, which fixes the
    partition each row landed in; rows are numbered inside their partition,
    and each partition's offset comes from a table of one row per partition.
    No task holds more than one slice, unlike a window without a partition.
    """
    n = partitions or shuffle_partitions(df)
    ranged = df.repartitionByRange(n, *order).withColumn("_part", F.spark_partition_id())
    shared_dir(df.sparkSession)
    ranged = ranged.checkpoint(eager=True)
    numbered = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_part").orderBy(*order))
    )
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_part", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_offset")
    )
    return numbered.join(F.broadcast(offsets), "_part").select(
        *df.columns, (F.col("_offset") + F.col("_local")).alias(rank_col)
    )
