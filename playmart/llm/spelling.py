"""Words that are written almost alike, and the common spelling of each rare one.

Words one edit apart agree in their first, their last or their outer thirds, so
they are brought together by those letters.  Each gathering is sorted and read
as a list: the rows of the edit matrix for a prefix serve all words that share
it, only the three cells around the diagonal are kept, and a range of words
whose common prefix is more than one edit away is skipped at once.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.llm.texts import LOWER

WORD = r"[A-Za-zÀ-ÿ]+"
# Words gathered in one task, on average.
GATHERING = 1 << 16
# Word and range pairs that a task follows at a time.
FRONTIER = 1 << 20


def word_counts(docs: DataFrame, pattern: str = WORD, shortest: int = 7, rarest: int = 2) -> DataFrame:
    """(word, n) for words of at least ``shortest`` letters that occur ``rarest`` times or more.

    Words are the matches of ``pattern`` in ``text`` with A-Z lower-cased; null is empty.
    """
    find = re.compile(pattern)

    def count(batches):
        for batch in batches:
            found: Counter[str] = Counter()
            for text in batch.column(0):
                found.update(find.findall((text.as_py() or b"").translate(LOWER).decode()))
            rows = [(w, n) for w, n in found.items() if len(w) >= shortest]
            words, counts = zip(*rows, strict=True) if rows else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array(counts, pa.int64())], ["word", "n"])

    counted = docs.select(F.encode("text", "UTF-8").alias("text")).mapInArrow(count, "word string, n bigint")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= rarest)


def shared_prefix(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Letters that rows of ``a`` and ``b`` have in common before they first differ."""
    differ = a != b
    return np.where(differ.any(axis=1), differ.argmax(axis=1), a.shape[1])


def one_edit_apart(letters: np.ndarray, size: np.ndarray, group: np.ndarray, known: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows in one group that are exactly one edit apart.

    ``letters`` holds a word in each row, filled up with zeros, sorted within
    consecutive groups; all words of a group share the first ``known`` letters.
    Words have the smallest ``size`` or one letter more; pairs of two longer words
    are left out.
    """
    rows, width = letters.shape
    short = width - 1
    common = np.zeros(rows, np.int64)
    common[1:] = shared_prefix(letters[1:], letters[:-1])
    common[np.flatnonzero(np.diff(group, prepend=-1))] = -1
    padded = np.pad(letters, ((0, 0), (1, 2)))  # letter j of a word is in column j + 1
    starts = {d: np.append(np.flatnonzero(common < d), rows) for d in range(known, width + 1)}
    firsts = starts[known]
    own = np.searchsorted(firsts, np.arange(rows), side="right") - 1
    edge = np.tile(np.array([1, 0, 1], np.int8), (rows, 1))
    stack = [(known, np.arange(rows), own, edge)]
    found = []
    while stack:
        depth, word, node, cells = stack.pop()
        if len(word) > FRONTIER:
            half = len(word) // 2
            stack += [(depth, word[s], node[s], cells[s]) for s in (slice(half, None), slice(half))]
            continue
        first = starts[depth][node]
        if depth >= short:
            # A word that ends here is the first of its range.
            ends = size[first] == depth
            column = size[word] - depth + 1
            ends &= (column >= 0) & ((depth == short) | (size[word] == short))
            w, f, c = word[ends], first[ends], column[ends]
            near = cells[ends][np.arange(len(w)), c] == 1
            found.append((w[near], f[near]))
        if depth == width or not len(word):
            continue
        # Each range splits by the next letter.
        below = starts[depth + 1]
        low, high = np.searchsorted(below, first), np.searchsorted(below, starts[depth][node + 1])
        parts = high - low
        source = np.repeat(np.arange(len(word)), parts)
        child = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts) + low[source]
        letter = letters[below[child], depth]
        source, child, letter = source[letter > 0], child[letter > 0], letter[letter > 0]
        w, above = word[source], cells[source]
        left = np.minimum(above[:, 1] + 1, above[:, 0] + (padded[w, depth] != letter))
        middle = np.minimum(np.minimum(above[:, 2], left) + 1, above[:, 1] + (padded[w, depth + 1] != letter))
        right = np.minimum(middle + 1, above[:, 2] + (padded[w, depth + 2] != letter))
        row = np.minimum(np.stack((left, middle, right), axis=1), 2).astype(np.int8)
        alive = row.min(axis=1) < 2
        stack.append((depth + 1, w[alive], child[alive], row[alive]))
    words, others = (np.concatenate(side) for side in zip(*found, strict=True))
    return words, others


def gathered(words: DataFrame) -> DataFrame:
    """Each word once for each way in which another may agree with it.

    ``short`` is the length of the shorter word of a pair, a third of it the part
    that may differ: ``way`` 0 shares the letters before the last third, 1 the
    outer thirds, 2 those after the first third.
    """
    length = F.char_length("word")
    third = F.floor(F.col("short") / 3).cast("int")
    rest = F.col("short") - third
    keys = F.array(
        F.expr("left(word, short - short div 3)"),
        F.concat(F.expr("left(word, short div 3)"), F.lit(" "), F.expr("right(word, short div 3)")),
        F.expr("right(word, short - short div 3)"),
    )
    return (
        words.withColumn("short", F.explode(F.array(length, length - 1)))
        .where((third > 0) & (rest > 0))
        .select("word", "n", "short", F.posexplode(keys).alias("way", "key"))
    )


def best_neighbours(table: pa.Table) -> pa.Table:
    """For the words of one gathering: how many are one edit away, and the most frequent of them."""
    short, way = table["short"][0].as_py(), table["way"][0].as_py()
    third = short // 3
    key = np.unique(np.array(table["key"].to_pylist()), return_inverse=True)[1]
    shared = np.bincount(key)[key] > 1
    table, key = table.filter(pa.array(shared)), key[shared]
    words = np.array(table["word"].to_pylist(), f"U{short + 1}")
    # Keys first, then the order in which the words are read.
    reading = np.array([w[::-1] for w in words], words.dtype) if way == 2 else words
    order = np.lexsort((reading, key))
    words, reading, key = words[order], reading[order], key[order]
    n = table["n"].to_numpy()[order]
    result = {"word": [], "n_near": [], "form_n": [], "form": []}
    if len(words):
        letters = reading.view(np.uint32).reshape(len(words), short + 1)
        size = np.char.str_len(words)
        known = (short - third, third, short - third)[way]
        a, b = one_edit_apart(letters, size, key, known)
        if way:
            # Pairs that agree in an earlier way are found there.
            forward = words.view(np.uint32).reshape(len(words), short + 1)
            before = shared_prefix(forward[a], forward[b])
            new = before < short - third
            if way == 2:
                new &= (before < third) | (shared_prefix(letters[a], letters[b]) < third)
            a, b = a[new], b[new]
        order = np.lexsort((words[b], -n[b], a))
        a, b = a[order], b[order]
        first = np.flatnonzero(np.diff(a, prepend=-1))
        result = {
            "word": words[a[first]].tolist(),
            "n_near": np.diff(np.append(first, len(a))),
            "form_n": n[b[first]],
            "form": words[b[first]].tolist(),
        }
    types = (pa.string(), pa.int64(), pa.int64(), pa.string())
    return pa.table({c: pa.array(v, t) for (c, v), t in zip(result.items(), types, strict=True)})


def last_forms(links: DataFrame) -> DataFrame:
    """(word, root): where the forms of each word lead; ``links`` has (word, form) without cycles."""
    roots = links.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next")
        longer = longer.checkpoint()
        if longer.where("next is not null").isEmpty():
            return roots
        roots = longer.drop("next")


def spelling_variants(words: DataFrame, ratio: int = 10) -> DataFrame:
    """word, form, root, n, n_near and form_n for each row of ``words`` (word, n).

    Words are near if one inserted, deleted or replaced letter turns one into the
    other.  ``form`` is the near word with the largest ``n``, the first by code
    points among equals, if it is at least ``ratio`` times as frequent; otherwise
    ``form`` and ``form_n`` are null.  ``root`` is the word that forms lead to in
    the end, the word itself without one.  Words are distinct, have three letters
    or more and no null; an empty table stays empty.
    """
    if ratio < 2:
        raise ValueError("a form must be at least twice as frequent")
    words = words.select("word", "n").checkpoint()
    keys = gathered(words)
    parts = 1 + words.count() // GATHERING
    place = F.pmod(F.xxhash64("key"), F.lit(parts))
    found = keys.groupBy("short", "way", place.alias("place")).applyInArrow(
        best_neighbours, "word string, n_near bigint, form_n bigint, form string"
    )
    best = found.groupBy("word").agg(
        F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("form_n")).alias("less"), "form")).alias("best")
    )
    common = -F.col("best.less") >= ratio * F.col("n")
    named = words.join(best, "word", "left").select(
        "word",
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(common, F.col("best.form")).alias("form"),
        F.when(common, -F.col("best.less")).alias("form_n"),
    ).checkpoint()
    roots = last_forms(named.where("form is not null"))
    return named.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
