"""Sets with the most similar members, from rows of (set, member)."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.operators.keys import with_stable_ids
from playmart.operators.ranking import top_per_group
from playmart.sources.storage import shared_dir

# Sets, and members of sets, that are searched in one task, on average.
BLOCK_SETS = 200_000
BLOCK_MEMBERS = 8_000_000


def most_similar_sets(
    rows: DataFrame, set_col: str, member_col: str, *, top: int = 10, min_shared: int = 2
) -> DataFrame:
    """(item, rank, other, similarity, shared): the ``top`` sets most similar to each set.

    The similarity of two sets is the number of members they share, at least
    ``min_shared``, divided by the number of members of either; ties go to the
    lower set.  Repeated rows count once and rows with a null are left out.

    Sets are dealt into blocks, and each pair of blocks meets in a task of its own.
    The task counts what a set shares with all sets of the other block and returns
    only the most similar ones, so pairs of sets are never shuffled or stored.  Sets
    too small to qualify and members of a single set are left out first.
    """
    members = rows.select(F.col(set_col).alias("item"), F.col(member_col).alias("member")).dropna().distinct()
    sizes = members.groupBy("item").agg(F.count("member").alias("size")).where(F.col("size") >= min_shared)
    sized = members.join(sizes, "item")
    busy = sized.groupBy("member").agg(F.count("item").alias("sets")).where("sets > 1")
    numbered = sized.join(with_stable_ids(busy.select("member"), "id"), "member")
    shared_dir(rows.sparkSession)
    sets = numbered.groupBy("item", "size").agg(F.collect_list("id").alias("members")).checkpoint()

    n_sets, n_members = sets.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.size("members")), F.lit(0))).first()
    blocks = 1 + max(n_sets // BLOCK_SETS, n_members // BLOCK_MEMBERS)
    # The sets to find others for come in smaller blocks, for more tasks.
    askers = 4 * blocks

    def dealt(own: str, parts: int, other: str, other_parts: int) -> DataFrame:
        """The sets, each in one block of its own side and once for every block of the other."""
        every = F.explode(F.sequence(F.lit(0), F.lit(other_parts - 1)))
        return sets.withColumn(own, F.pmod(F.xxhash64("item"), F.lit(parts)).cast("int")).withColumn(other, every)

    asking = dealt("asker", askers, "block", blocks).groupBy("asker", "block")
    searched = dealt("block", blocks, "asker", askers).groupBy("asker", "block")
    item = members.schema["item"].dataType.simpleString()
    # One more than asked for, as a set also finds itself.
    near = asking.cogroup(searched).applyInArrow(
        partial(_most_similar, top=top + 1, min_shared=min_shared),
        f"item {item}, other {item}, similarity double, shared bigint",
    )
    return top_per_group(
        near.where("item != other"), ["item"], [F.col("similarity").desc(), F.col("other")], top, rank="rank"
    ).select("item", "rank", "other", "similarity", "shared")


def _most_similar(asking: pa.Table, searched: pa.Table, top: int, min_shared: int) -> pa.Table:
    """The ``top`` sets of ``searched`` most similar to each set of ``asking``."""
    searched = searched.sort_by("item")  # ties go to the lower set
    n, sizes = searched.num_rows, searched["size"].to_numpy()
    members = pc.list_flatten(searched["members"]).to_numpy()
    order = np.argsort(members)
    holders = np.repeat(np.arange(n), pc.list_value_length(searched["members"]).to_numpy())[order]
    members = members[order]
    asked = pc.list_flatten(asking["members"]).to_numpy()
    first, last = np.searchsorted(members, asked, "left"), np.searchsorted(members, asked, "right")
    ends = np.cumsum(pc.list_value_length(asking["members"]).to_numpy())

    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64))]
    start = 0
    for row, (end, size) in enumerate(zip(ends, asking["size"].to_numpy(), strict=True)):
        met = np.concatenate([holders[a:b] for a, b in zip(first[start:end], last[start:end], strict=True)])
        start = end
        if len(met) < n // 16:
            others, shared = np.unique(met, return_counts=True)
        else:
            shared = np.bincount(met, minlength=n)
            others = np.flatnonzero(shared)
            shared = shared[others]
        enough = shared >= min_shared
        others, shared = others[enough], shared[enough]
        similarity = shared / (size + sizes[others] - shared)
        if len(others) > top:
            near = np.flatnonzero(similarity >= np.partition(similarity, -top)[-top])
            others, shared, similarity = others[near], shared[near], similarity[near]
        best = np.argsort(-similarity, kind="stable")[:top]
        found.append((np.full(len(best), row), others[best], similarity[best], shared[best]))
    rows, others, similarity, shared = map(np.concatenate, zip(*found, strict=True))
    return pa.table(
        {
            "item": asking["item"].take(pa.array(rows)),
            "other": searched["item"].take(pa.array(others)),
            "similarity": similarity,
            "shared": shared,
        }
    )
