"""Near-duplicate groups from 64-bit fingerprints that differ in few bits.

Distinct fingerprints form a binary trie.  The trie is joined with itself by
walking down pairs of nodes together: each step adds a bit to both, a pair
collects the bits in which it differs, and is dropped once it differs in more
bits than allowed.  If two fingerprints differ in at most 2k bits, one of their
halves differs in at most k, so the walk is done once with either half first
and allows k bits there, which prunes most pairs early.

The upper levels are walked by Spark: subtrees whose prefixes are near each
other meet in one task, where the rest of the walk runs on arrays.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.llm.texts import LOWER, with_text_values
from playmart.operators.components import connected_components

SEED = 42
# Distinct fingerprints in one subtree, on average.
SUBTREE = 1 << 14
# Node pairs held at a time while a task walks its part of the trie.
FRONTIER = 1 << 21


def fingerprint(data: bytes, shingle: int = 4) -> int:
    """The SimHash of a text as a signed 64-bit number; 0 without words.

    A bit is set if it is set in more than half of the XXH64 hashes of all runs
    of ``shingle`` lower-cased words, repeats included.
    """
    words = data.translate(LOWER).split()
    if not words:
        return 0
    line = b" ".join(words)
    past = np.cumsum([len(w) + 1 for w in words])
    first = np.concatenate(([0], past[:-1]))
    size = min(shingle, len(words))
    spans = zip(first[: len(words) - size + 1].tolist(), (past[size - 1 :] - 1).tolist(), strict=True)
    digest = xxhash.xxh64_intdigest
    count = len(words) - size + 1
    hashes = np.fromiter((digest(line[a:b], SEED) for a, b in spans), np.uint64, count)
    ones = np.zeros(64, np.int64)
    for start in range(0, count, 1 << 16):
        some = hashes[start : start + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(some, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(2 * ones > count, bitorder="little")
    return int(bits.view(np.int64)[0])


def with_fingerprint(
    docs: DataFrame, shingle: int = 4, keep: list[str] | None = None
) -> DataFrame:
    """Append ``code``, the fingerprint of ``text`` as a signed 64-bit number."""
    return with_text_values(
        docs, "text", "code bigint", lambda: lambda data: (fingerprint(data, shingle),), keep
    )


def join_labels(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Unite the groups of ``a[i]`` and ``b[i]``; ``label`` points to each group's first member."""
    while True:
        x, y = label[a], label[b]
        apart = x != y
        if not apart.any():
            return
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(label, np.maximum(x, y), np.minimum(x, y))
        while (label != label[label]).any():
            label[:] = label[label]


def trie_levels(codes: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each depth: the nodes' first leaves (and the end), and their first children.

    The second child of a node, if it has two, follows the first.  A lone child
    is known by its bit in the leaf.
    """
    levels = []
    starts = np.array([0, len(codes)])
    for depth in range(65):
        if depth < 64:
            prefix = codes >> np.uint64(63 - depth)
            below = np.append(np.flatnonzero(np.append(True, prefix[1:] != prefix[:-1])), len(codes))
        else:
            below = starts
        levels.append((starts, np.searchsorted(below, starts)))
        starts = below
    return levels


def link_subtrees(
    codes: np.ndarray, depth: int, low: int, high: int, most: int
) -> np.ndarray:
    """Group sorted distinct ``codes`` by links between two subtrees of the trie.

    The subtrees have the prefixes ``low`` and ``high`` of ``depth`` bits, which
    may be the same.  Returns for each code the index of its group's first.
    Allowed differences grow from 1 to ``most``: a node pair whose leaves all
    belong to one group already is skipped, so a dense group of near copies
    costs no comparison of all its pairs.
    """
    label = np.arange(len(codes))
    levels = trie_levels(codes)
    bit = [np.uint64(63 - d) for d in range(64)]
    top_starts = levels[depth][0]
    prefixes = (codes[top_starts[:-1]] >> np.uint64(64 - depth)) if depth else np.zeros(1, np.uint64)
    roots = [int(np.flatnonzero(prefixes == np.uint64(p))[0]) for p in (low, high) if (prefixes == np.uint64(p)).any()]
    if len(roots) < 2:
        return label
    apart = bin(low ^ high).count("1")
    for allowed in range(1, most + 1):
        if apart > allowed // 2:
            continue
        uniform = []
        for starts, _ in levels:
            smallest = np.minimum.reduceat(label, starts[:-1])
            same = smallest == np.maximum.reduceat(label, starts[:-1])
            uniform.append(np.where(same, smallest, -1 - np.arange(len(smallest))))
        stack = [(depth, *(np.array([x]) for x in (*roots, apart)))]
        while stack:
            d, a, b, differ = stack.pop()
            starts, child = levels[d]
            # Leaves of one group need no more links, except a node with itself.
            open_pairs = uniform[d][a] != uniform[d][b]
            open_pairs |= (a == b) & (uniform[d][a] < 0)
            a, b, differ = a[open_pairs], b[open_pairs], differ[open_pairs]
            single = (starts[a + 1] - starts[a] == 1) & (starts[b + 1] - starts[b] == 1)
            if single.any():
                x, y = starts[a[single]], starts[b[single]]
                near = np.bitwise_count(codes[x] ^ codes[y]) <= allowed
                join_labels(label, x[near], y[near])
                a, b, differ = a[~single], b[~single], differ[~single]
            if not len(a):
                continue
            if len(a) > FRONTIER:
                half = len(a) // 2
                stack += [(d, a[half:], b[half:], differ[half:]), (d, a[:half], b[:half], differ[:half])]
                continue
            budget = allowed // 2 if d < 32 else allowed
            below = levels[d + 1][0]
            pairs = []
            for i in (0, 1):
                for j in (0, 1):
                    x, y = child[a] + i, child[b] + j
                    real = (x < child[a + 1]) & (y < child[b + 1]) & ((a != b) | (i <= j))
                    x, y, so_far = x[real], y[real], differ[real]
                    bits = (codes[below[x]] ^ codes[below[y]]) >> bit[d] & np.uint64(1)
                    so_far = so_far + bits.astype(so_far.dtype)
                    left = so_far <= budget
                    pairs.append((x[left], y[left], so_far[left]))
            stack.append((d + 1, *(np.concatenate(p) for p in zip(*pairs, strict=True))))
    return label


def fingerprint_links(codes: DataFrame, most: int, subtree: int = SUBTREE) -> DataFrame:
    """Links (a, b) that connect all ``code`` values differing in ``most`` bits or fewer.

    ``codes`` holds each value once.  A task returns one link at most for each
    of its fingerprints, enough to connect them, never all pairs.
    """
    n = codes.count()
    depth = min(32, max(0, (n // subtree).bit_length()))
    near = [
        sum(1 << i for i in flipped)
        for k in range(most // 2 + 1)
        for flipped in combinations(range(depth), k)
    ]
    # Rotating by 32 bits puts the other half first.
    turned = F.shiftleft("code", 32).bitwiseOR(F.shiftrightunsigned("code", 32))
    prefix = F.shiftrightunsigned("word", 64 - depth) if depth else F.lit(0).cast("bigint")
    meetings = (
        codes.select(F.posexplode(F.array("code", turned)).alias("turn", "word"))
        .withColumn("prefix", prefix)
        .withColumn("flip", F.explode(F.array(*[F.lit(f).cast("bigint") for f in near])))
        .withColumn("other", F.col("prefix").bitwiseXOR(F.col("flip")))
        .select("turn", F.least("prefix", "other").alias("low"), F.greatest("prefix", "other").alias("high"), "word")
    )

    def link(key: tuple, table: pa.Table) -> pa.Table:
        turn, low, high = (k.as_py() for k in key)
        words = np.sort(table["word"].to_numpy().view(np.uint64))
        label = link_subtrees(words, depth, low, high, most)
        linked = label != np.arange(len(words))
        pairs = [words[linked], words[label[linked]]]
        if turn:
            pairs = [(w << np.uint64(32)) | (w >> np.uint64(32)) for w in pairs]
        return pa.table({"a": pairs[0].view(np.int64), "b": pairs[1].view(np.int64)})

    return meetings.groupBy("turn", "low", "high").applyInArrow(link, "a bigint, b bigint")


def near_duplicates(fingerprints: DataFrame, identity: str = "doc_id", most: int = 4) -> DataFrame:
    """Append ``component_id`` to a table with ``identity`` and ``code``.

    Fingerprints differing in ``most`` bits or fewer are linked, also through
    others; ``component_id`` is the smallest id that a row's links reach, itself
    included (null if none of them has an id).  Equal fingerprints travel as one
    row, whatever their number.  Repeated rows stay, an empty table stays empty.
    """
    codes = fingerprints.groupBy("code").agg(F.min(identity).alias("first_id")).checkpoint()
    links = fingerprint_links(codes.select("code"), most)
    roots = connected_components(links)
    rooted = codes.join(roots, codes["code"] == roots["node"], "left").select(
        "code", "first_id", F.coalesce("root", "code").alias("root")
    )
    lowest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = rooted.join(lowest, "root").select("code", "component_id")
    return fingerprints.drop("component_id").join(named, "code")


def without_near_duplicates(docs: DataFrame, shingle: int = 4, most: int = 4) -> DataFrame:
    """Keep one document of each group of near duplicates, the one with the smallest ``doc_id``.

    Documents are told apart by ``doc_id`` and text, so different texts that share
    an id do not stand for each other.  A null id counts as smaller than any
    other.  Of rows with the same id and text one stays.
    """
    keyed = docs.withColumn("_id", F.struct("doc_id", F.xxhash64("text").alias("text")))
    marks = with_fingerprint(keyed, shingle, keep=["_id"]).checkpoint()
    extra = near_duplicates(marks, "_id", most).where("_id <> component_id").select("_id").distinct()
    kept = keyed.join(extra, "_id", "left_anti")
    if not marks.groupBy("_id").count().where("count > 1").isEmpty():
        kept = kept.dropDuplicates(["_id"])
    return kept.select(*docs.columns)
