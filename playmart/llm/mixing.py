"""Mix sources to target weights, to the word.

Every source gets a budget of words.  Its documents are laid out in a random
but repeatable order, a distributed running total of words says where each
document starts, and the order is read from its start until the budget is
spent, again from the start when the budget exceeds the source.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmart.llm.order import slice_of, slice_totals, total_before

WORDS = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Runs of characters other than space, tab and line breaks; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORDS)), F.lit(0)).cast("bigint")


def source_targets(
    sources: DataFrame, weights: Sequence[float], share: float, most_repeats: int
) -> DataFrame:
    """Append ``target`` to a table of one row per source with its ``source_size``.

    Sources in code-point order, null last, take the ``weights`` in turn.
    Together the targets make ``share`` of all words.  No target exceeds
    ``most_repeats`` times its source; what a source cannot take is shared among
    the others by weight.  That leaves every source below its limit at the same
    number of words per unit of weight: the largest of the levels at which the
    sources would stand if those with a lower limit per weight were full.

    The windows here run over one row per source, not over documents.
    """
    everything = Window.partitionBy(F.lit(0))
    by_name = everything.orderBy(F.col("source").asc_nulls_last())
    fills_first = everything.orderBy("_limit_per_weight", "_place")
    before = fills_first.rowsBetween(Window.unboundedPreceding, -1)
    onwards = fills_first.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    turn = F.array(*[F.lit(float(w)) for w in weights])
    return (
        sources.withColumn("_place", F.row_number().over(by_name) - 1)
        .withColumn("_weight", turn[F.col("_place") % len(weights)])
        .withColumn("_limit", F.col("source_size") * F.lit(most_repeats))
        .withColumn("_limit_per_weight", F.col("_limit") / F.col("_weight"))
        .withColumn("_wanted", F.sum("source_size").over(everything) * F.lit(float(share)))
        .withColumn(
            "_level",
            (F.col("_wanted") - F.coalesce(F.sum("_limit").over(before), F.lit(0)))
            / F.sum("_weight").over(onwards),
        )
        .withColumn(
            "target",
            F.least(
                F.col("_limit").cast("double"),
                F.max("_level").over(everything) * F.col("_weight"),
            ),
        )
        .drop("_place", "_weight", "_limit", "_limit_per_weight", "_wanted", "_level")
    )


def mix_sources(
    docs: DataFrame,
    size: Column,
    identity: list[str],
    weights: Sequence[float] = (5, 2, 1),
    share: float = 1.0,
    most_repeats: int = 3,
    seed: int = 11,
) -> DataFrame:
    """Append ``size``, ``source_size``, ``target`` and ``taken`` to ``docs``.

    ``taken`` is the number of words that the mix takes from the document over
    all its repeats.  The taken words of a source add up to its target, rounded
    to a word: the document in which the budget ends gives its first words only.
    Documents without words take part with nothing.  The order of documents
    follows a hash of the ``identity`` columns, so reruns agree; rows equal in
    all of them are interchangeable.  Sources may be null, an empty table stays
    empty, and columns of ``docs`` with the names of results are replaced.
    """
    results = ("size", "source_size", "target", "taken")
    kept = [c for c in docs.columns if c not in results]
    sized = (
        docs.withColumn("_size", size)
        .withColumn(
            "_source", F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit("null"))
        )
        .withColumn("_key", F.xxhash64(F.lit(seed), *identity))
        .withColumn("_slice", slice_of(F.col("_key")))
        .select(*kept, "_size", "_source", "_key", "_slice")
    )
    # One row per source and slice, read several times below.
    slices = slice_totals(sized, "_source", "_slice", F.col("_size")).checkpoint()
    sources = source_targets(
        slices.groupBy("_source")
        .agg(F.sum("total").alias("source_size"))
        .withColumn("source", F.when(F.col("_source") != "null", F.expr("substring(_source, 2)"))),
        weights,
        share,
        most_repeats,
    ).drop("source")
    starts = slices.join(sources, "_source").select(
        "_source", "_slice", "before", "source_size", "target"
    )
    start = F.col("before") + total_before(
        "_source", "_slice", ["_key", *identity], F.col("_size")
    )
    whole_rounds = F.expr("_budget div source_size")
    last_round = F.col("_budget") % F.col("source_size") - F.col("_start")
    return (
        sized.join(starts, ["_source", "_slice"])
        .withColumn("_start", start)
        .withColumn("_budget", F.round("target").cast("bigint"))
        .select(
            *kept,
            F.col("_size").alias("size"),
            "source_size",
            "target",
            F.when(F.col("_size") == 0, F.lit(0))
            .otherwise(
                whole_rounds * F.col("_size")
                + F.greatest(F.lit(0), F.least(F.col("_size"), last_round))
            )
            .cast("bigint")
            .alias("taken"),
        )
    )


def mixed_rows(mixed: DataFrame, columns: list[str]) -> DataFrame:
    """The mix as rows: each document as often as its taken words fill it.

    Documents stay whole: the one in which a source's budget ends is taken once
    more if at least half of it lies within the budget.
    """
    times = F.round(F.col("taken") / F.col("size")).cast("int")
    return (
        mixed.where(F.col("size") > 0)
        .withColumn("_repeat", F.explode(F.array_repeat(F.lit(0), times)))
        .select(*columns)
    )
