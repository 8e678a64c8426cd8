"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _lowest_neighbour(links: DataFrame) -> DataFrame:
    return links.groupBy("a").agg(F.min("b").alias("low"))


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every linked node that is not itself the root.

    ``links`` has two columns ``a`` and ``b`` of one type that has an order, such as
    numbers or text; the root is the smallest node of a component.  Two steps
    alternate until nothing changes: each node hands its larger neighbours, then
    its smaller ones, to the lowest neighbour it knows (the large-star and
    small-star operations), so chains shrink quickly and every component ends as a
    star around its root.  The lowest neighbour is a partial aggregate that is
    joined back, so a node with very many neighbours is never gathered in one task.
    """
    links = links.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    ).distinct().checkpoint()
    before = None
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = (
            both.join(_lowest_neighbour(both), "a")
            .where("b > a")
            .select(F.col("b").alias("a"), F.least("a", "low").alias("b"))
            .distinct()
        )
        ways = F.array(
            F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b"))
        )
        small = (
            large.join(_lowest_neighbour(large), "a")
            .select(F.explode(ways).alias("l"))
            .select("l.a", "l.b")
            .where("a <> b")
            .distinct()
        )
        links = small.checkpoint()
        now = tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now
