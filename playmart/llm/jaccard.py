"""Documents whose sets of word n-grams overlap strongly, found without comparing all pairs.

Two sets of similar size that share most of their members differ in few.  Deal
the members into more segments than they may differ in, and some segment must be
the same on both sides, or differ in one member only.  Documents therefore meet
on hashes of whole segments; of some segments also with one member left out.
How many segments of either kind a size band gets is chosen by estimated cost.

A band has some segments more than it needs, so each document can leave out as
many of those that it shares with the most others.  Of the segments that two
similar documents have in common, the rarest is never left out on either side,
so no link is lost.

Each set also has a sketch: one bit for each of 512 places, flipped by every member
that falls there.  Common members cancel out, so two sketches never differ in more
bits than the sets in members.  Pairs whose sketches differ in more than that are
dropped where they meet; all others are verified on their n-grams.
"""

from __future__ import annotations

from functools import cache, reduce
from math import exp
from operator import add

import numpy as np
import pyarrow as pa
import pyarrow.compute
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.llm.lookup import ASKED, answer, ask, asked, per_chunk, totals_of
from playmart.llm.texts import LOWER, with_text_values
from playmart.operators.components import connected_components

# Estimated cost of a segment that many documents have alike, in rows.
COMMON = 5000
# Rounds against one partner each, before documents are compared within segments.
MOST_ROUNDS = 3
# Segment hashes that are counted together in a task, about.
CHUNK_MARKS = 2 << 20
# The part of a hash that is counted; more would travel without telling more apart.
COUNTED = ~np.uint64(0xFFFF)
# Sets whose 8-byte names are sent to every executor, at most.
SENT_NODES = 1 << 20
# 64-bit words of a sketch.
WORDS = [f"w{n}" for n in range(8)]


def ngram_hashes(data: bytes, size: int = 4) -> set[int]:
    """XXH64 of each distinct run of ``size`` lower-cased words; of the whole text if it has fewer."""
    words = data.translate(LOWER).split()
    if not words:
        return set()
    line = b" ".join(words)
    past = np.cumsum([len(w) + 1 for w in words])
    size = min(size, len(words))
    first = np.concatenate(([0], past[:-1]))[: len(words) - size + 1]
    digest = xxhash.xxh64_intdigest
    return {digest(line[a:b]) for a, b in zip(first.tolist(), (past[size - 1 :] - 1).tolist(), strict=True)}


def most_differences(small: int, large: int, percent: int) -> int:
    """Members in one of two sets but not in both, at most, if ``percent`` of their union is common."""
    return (small + large) * (100 - percent) // (100 + percent)


@cache
def size_bands(percent: int, past: int) -> list[tuple[int, int]]:
    """Bands (lowest, highest size) such that similar sets lie in the same or in adjacent ones.

    They begin at the smallest size that can be similar to another one and reach ``past`` at least.
    """
    low = -(-percent // (100 - percent)) if percent < 100 else past + 1
    bands = []
    while not bands or bands[-1][1] < past:
        # Two steps of similarity wide, so only half of all sets are near the band below.
        bands.append((low, max(low, low * 10000 // percent**2)))
        low = bands[-1][1] + 1
    return bands


@cache
def segments(low: int, high: int, percent: int) -> tuple[int, int, int]:
    """How many segments of a band match with one member left out, how many only whole, how many to spare.

    The first kind counts twice, as both of its sides may differ in a member.
    Costs are rows, plus ``COMMON`` for each segment expected to say too little:
    an empty one beyond those that can be left out, or a loose one with a single
    member at most.
    """
    needed = most_differences(high, high * 100 // percent, percent) + 1

    def cost(choice: tuple[int, int]) -> float:
        loose, whole = choice
        members = low / (2 * loose + whole)
        spare = 2 * loose + whole - needed
        empty = whole * exp(-members)
        chance, beyond = exp(-empty), 0.0
        for count in range(1, spare + 20):
            chance *= empty / count
            beyond += max(0, count - spare) * chance
        alike = beyond + loose * exp(-2 * members) * (1 + 2 * members)
        return whole + loose * (1 + 2 * members) + COMMON * alike

    least = min(needed // 16, 255)
    weights = {needed + spare for spare in (*range(4), least, needed // 8, needed // 4) if least <= spare < 256}
    loose, whole = min(((n, w - 2 * n) for w in weights for n in range(min(w // 2, 20) + 1)), key=cost)
    return loose, whole, 2 * loose + whole - needed


def mixed(x: np.ndarray, salt: int) -> np.ndarray:
    """A well-spread 64-bit function of unsigned numbers, another one for each ``salt``."""
    x = x + np.uint64((salt * 0x9E3779B97F4A7C15 + 0x632BE59BD9B4E019) % 2**64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(31))


def signatures(hashes: np.ndarray, band: int, percent: int) -> np.ndarray:
    """Hashes of the segments of a set as dealt for ``band``.

    The lowest byte of a hash says how many such segments a set can leave out in
    this band; it is 0 for those with one member left out, which always count.
    """
    low, high = size_bands(percent, len(hashes))[band]
    loose, whole, spare = segments(low, high, percent)
    slots = mixed(hashes, 2 * band) >> np.uint64(32)
    slots = (slots * np.uint64(2 * loose + whole) >> np.uint64(32)).astype(np.int64)
    place = np.where(slots < 2 * loose, slots // 2, slots - loose)
    order = np.argsort(place)
    place, values = place[order], mixed(hashes, 2 * band + 1)[order]
    so_far = np.concatenate((np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)))
    cuts = np.searchsorted(place, np.arange(loose + whole + 1))
    sums = so_far[cuts[1:]] - so_far[cuts[:-1]]
    # Every member of the first segments once left out.
    less = slice(0, cuts[loose])
    names = np.concatenate((np.arange(loose + whole), place[less])).astype(np.uint64)
    contents = np.concatenate((sums, sums[place[less]] - values[less]))
    marks = mixed(contents ^ mixed(names, band), band)
    return (marks & ~np.uint64(255)) | np.where(names >= np.uint64(loose), np.uint64(spare), np.uint64(0))


def sketch(hashes: np.ndarray) -> list[int]:
    """Whether an odd number of members falls on each place, as signed 64-bit words."""
    places = mixed(hashes, 0) % np.uint64(64 * len(WORDS))
    odd = np.bincount(places.astype(np.int64), minlength=64 * len(WORDS)) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64).tolist()


def may_link(a: Column, b: Column, percent: int) -> Column:
    """False if the sketches show that two sets differ in too many members."""
    bits = reduce(add, [F.bit_count(a[w].bitwiseXOR(b[w])) for w in WORDS])
    return bits * F.lit(100 + percent) <= (a["n"] + b["n"]) * F.lit(100 - percent)


def described(data: bytes, size: int, percent: int) -> tuple:
    """Values of ``with_segments`` for one text."""
    hashes = np.sort(np.fromiter(ngram_hashes(data, size), np.uint64))
    n = len(hashes)
    if not n:
        return 0, None, None, None, []
    node = xxhash.xxh64_intdigest(hashes.tobytes()) - (1 << 63)
    packed = pa.compress(data, codec="zstd", asbytes=True)
    bands = list(enumerate(size_bands(percent, n)))[-2:]
    near = [band for band, (low, high) in bands if low <= n <= high * 100 // percent]
    marks = [signatures(hashes, band, percent).view(np.int64) for band in near]
    return n, node, (n, *sketch(hashes)), (len(data), packed), np.concatenate(marks) if marks else []


def with_segments(docs: DataFrame, size: int, percent: int, keep: list[str]) -> DataFrame:
    """For each text its set's size, hash and sketch, the packed text, and segment hashes for up to two bands."""
    words = ", ".join(f"{w}: bigint" for w in WORDS)
    fields = (
        f"n_shingles bigint, node bigint, sketch struct<n: bigint, {words}>, "
        "packed struct<size: bigint, data: binary>, marks array<bigint>"
    )
    return with_text_values(docs, "text", fields, lambda: lambda data: described(data, size, percent), keep)


def in_chunks(described_docs: DataFrame) -> tuple[DataFrame, int, int]:
    """(chunk, node, marks) of the sets with segments, cut as they lie in their partitions.

    Also returns how many chunks each partition has and how many ranges of hashes
    hold as many as a chunk.  The partitions must be fixed, as after a checkpoint.
    """
    marked = described_docs.where("size(marks) > 0").withColumn("chunk", F.spark_partition_id())
    sizes = marked.groupBy("chunk").agg(F.sum(F.size("marks")).alias("n")).agg(F.max("n"), F.sum("n")).first()
    largest, total = (1 + (n or 0) // CHUNK_MARKS for n in sizes)
    chunk = (F.col("chunk") * largest + F.pmod("node", F.lit(largest))).cast("int")
    return marked.select(chunk.alias("chunk"), "node", "marks"), largest, total


def flat_marks(chunk: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The hashes of all different sets of a chunk, the set that each belongs to, and the sets' nodes."""
    nodes, first = np.unique(chunk["node"].to_numpy(), return_index=True)
    marks = chunk["marks"].take(pa.array(first)).combine_chunks()
    return marks.flatten().to_numpy().view(np.uint64), np.repeat(np.arange(len(nodes)), marks.value_lengths()), nodes


def meeting_places(described_docs: DataFrame) -> DataFrame:
    """(mark, node, meets): segment hashes that several sets have, without those left out.

    Most hashes belong to one set only.  They are counted without their lowest
    two bytes, in packed form, and never get a row of their own.  ``meets`` tells
    how often the segments of a set occur in all, those left out included, in
    units of 64: it is high in the middle of a large group of near copies.
    """
    chunks, largest, parts = in_chunks(described_docs)

    def count(batches):
        found = [[] for _ in range(largest)]
        for batch in batches:
            table = pa.Table.from_batches([batch])
            for chunk in np.unique(batch.column("chunk")):
                found[chunk % largest].append(table.filter(pa.compute.equal(table["chunk"], chunk)))
        for tables in filter(None, found):
            table = pa.concat_tables(tables)
            distinct, uses = np.unique(flat_marks(table)[0] & COUNTED, return_counts=True)
            yield from asked(ask(0, table["chunk"][0].as_py(), parts, distinct, uses)).to_batches()

    def choose(table: pa.Table, answers: pa.Table) -> pa.Table:
        marks, owner, nodes = flat_marks(table)
        _, place = np.unique(marks & COUNTED, return_inverse=True)
        uses = totals_of(answers, 0, 1)[0][place].astype(np.int64)
        marks, owner, uses = (x[uses > 1] for x in (marks, owner, uses))
        spare = (marks & np.uint64(255)).astype(np.int64)
        meets = (np.bincount(owner, uses, len(nodes)) // 64).astype(np.int64)
        # The most used first among those of a set that it can leave out.
        order = np.lexsort((marks, -uses, spare, owner))
        marks, group, spare = marks[order], (owner * 256 + spare)[order], spare[order]
        rank = np.arange(len(group)) - np.searchsorted(group, group)
        kept = rank >= spare
        owner = group[kept] // 256
        return pa.table({"mark": marks[kept].view(np.int64), "node": nodes[owner], "meets": meets[owner]})

    answers = answer(chunks.mapInArrow(count, ASKED))
    return per_chunk(chunks, choose, "mark bigint, node bigint, meets bigint", answers).distinct()


def verified(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (a, b) of which ``percent`` of all distinct n-grams are common to both.

    ``texts`` has ``node`` and ``packed``, repeated where several documents have the
    same set; only those of the pairs are read.
    """
    pairs = pairs.checkpoint()
    needed = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct().checkpoint()
    if needed.count() <= SENT_NODES:
        # The texts not needed then stay where they are; with more nodes all are shuffled.
        needed = F.broadcast(needed)
    texts = texts.join(needed, "node", "left_semi").groupBy("node").agg(F.min("packed").alias("packed"))
    sides = (texts.select(F.col("node").alias(c), F.col("packed").alias(f"text_{c}")) for c in "ab")
    both = pairs
    for side, name in zip(sides, "ab", strict=True):
        both = both.join(side, name)

    def check(batches):
        last, known = None, set()

        def hashes(text) -> set[int]:
            return ngram_hashes(pa.decompress(text["data"], text["size"], codec="zstd", asbytes=True), size)

        for batch in batches:
            near = []
            for a, b, text_a, text_b in zip(*(batch.column(c) for c in ("a", "b", "text_a", "text_b")), strict=True):
                if b.as_py() != last:
                    last, known = b.as_py(), hashes(text_b.as_py())
                other = hashes(text_a.as_py())
                common = len(known & other)
                near.append(100 * common >= percent * (len(known) + len(other) - common))
            yield batch.select(["a", "b"]).filter(pa.array(near, pa.bool_()))

    return both.mapInArrow(check, "a bigint, b bigint")


def linked_sets(members: DataFrame, sets: DataFrame, size: int, percent: int) -> DataFrame:
    """(node, root) of all sets that are linked, directly or through others, with a smaller one.

    First each set is compared with one partner, the one it meets most often
    among the first of each segment, so a large group of copies costs one
    comparison for each of them.  The first of a segment is the set that meets the
    most others.  It differs least from the rest of its group, so most links show
    at once; later rounds take others.  Sets that meet but are still in different
    groups are then compared pair by pair, whatever their number: by their
    sketches where they meet, and by their texts if those leave it open.

    ``sets`` has ``node``, ``sketch`` and ``packed``, repeated for equal sets.
    """
    spark = members.sparkSession
    texts = sets.select("node", "packed")
    sketches = sets.select("node", "sketch").join(members.select("node"), "node", "left_semi").dropDuplicates(["node"]).checkpoint()
    near = may_link(F.col("sketch_a"), F.col("sketch_b"), percent)
    roots = spark.createDataFrame([], "node bigint, root bigint")
    before = None
    for turn in range(MOST_ROUNDS + 1):
        named = members.join(roots, "node", "left").select("mark", "node", "meets", F.coalesce("root", "node").alias("root"))
        chance = F.pmod(F.xxhash64("node", F.lit(turn)), F.lit(1 << 16))
        order = chance if turn else F.col("meets") * (1 << 16) + chance
        groups = named.groupBy("mark", "root").agg(
            F.count(F.lit(1)).alias("n"), F.max(order).alias("order"), F.max_by("node", order).alias("first")
        )
        places = (
            groups.groupBy("mark")
            .agg(
                ((F.sum("n") * F.sum("n") - F.sum(F.col("n") * F.col("n"))) / 2).alias("apart"),
                F.max_by(F.struct("first", "root"), F.struct("n", "order", "first")).alias("partner"),
            )
            .where("apart > 0")
            .checkpoint()
        )
        found = places.agg(F.sum("apart"), F.sum(F.sqrt("apart"))).first()
        if not found[0]:
            break
        open_places = named.join(places, "mark")
        last = turn == MOST_ROUNDS or found[0] <= 4 * found[1] or (before and 10 * found[0] > 9 * before)
        if last:
            sketched = open_places.select("mark", "node", "root").join(sketches, "node")
            left, right = (
                sketched.select("mark", *[F.col(c).alias(f"{c}_{side}") for c in ("node", "root", "sketch")]) for side in "ab"
            )
            met = left.join(right, (left["mark"] == right["mark"]) & (F.col("root_a") < F.col("root_b")) & near)
            pairs = met.select(F.col("node_a").alias("a"), F.col("node_b").alias("b")).distinct()
        else:
            pairs = (
                open_places.where("root <> partner.root")
                .groupBy(F.col("node").alias("a"), F.col("partner.first").alias("b"))
                .count()
                .groupBy("a")
                .agg(F.max_by("b", F.struct("count", "b")).alias("b"))
            )
            for side in "ab":
                pairs = pairs.join(sketches.toDF(side, f"sketch_{side}"), side)
            pairs = pairs.where(near).select("a", "b")
        links = verified(pairs, texts, size, percent).union(roots.toDF("a", "b"))
        roots = connected_components(links)
        if last:
            break
        before = found[0]
    return roots


def similar_groups(
    docs: DataFrame, size: int = 5, percent: int = 80, identity: str = "doc_id"
) -> DataFrame:
    """``identity``, ``n_shingles`` and ``component_id`` for each document.

    Documents are linked if ``percent`` of all distinct runs of ``size`` words
    in either are in both; a text with fewer words is one run.  ``component_id``
    is the smallest ``identity`` that links reach, the row's own included; null
    if none of them has one.  Null and empty texts have no runs and no links.
    Repeated rows stay, equal sets travel as one, an empty table stays empty.
    """
    known = with_segments(docs, size, percent, [identity]).checkpoint()
    members = meeting_places(known).checkpoint()
    roots = linked_sets(members, known.where("node is not null"), size, percent)
    first = known.where("node is not null").groupBy("node").agg(F.min(identity).alias("first"))
    rooted = first.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node")).checkpoint()
    lowest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = rooted.join(lowest, "root").select("node", "component_id")
    joined = known.select(identity, "n_shingles", "node").join(named, "node", "left")
    alone = F.when(F.col("node").isNull(), F.col(identity)).otherwise(F.col("component_id"))
    return joined.select(identity, "n_shingles", alone.alias("component_id"))
