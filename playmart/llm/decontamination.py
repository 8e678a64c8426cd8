"""Find benchmark passages in documents with a multi-pattern search over words.

The patterns are all windows of ten consecutive words of the benchmark items.
The search follows Wu and Manber with words as letters: a shift table over
blocks of two words says how far the search may jump, the hashes of the last and
the first block of a window select the patterns worth testing, and a direct
comparison confirms each occurrence.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterable
from dataclasses import dataclass
from zlib import crc32

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.llm.texts import with_text_values

WINDOW = 10
# Bytes of benchmark text searched for in one pass over the documents.
PASS_BYTES = 16 << 20
# Slots of a shift table at most, as a power of two.
MOST_SLOT_BITS = 24

_KEPT = bytes(range(48, 58)) + bytes(range(97, 123)) + bytes(range(128, 256))
# Lower-cases A-Z and turns every ASCII byte that is no letter or digit into a space.
_WORD_BYTES = bytes(
    b if b in _KEPT else b + 32 if 65 <= b <= 90 else 32 for b in range(256)
)


def words_of(data: bytes) -> list[bytes]:
    """Lower-cased runs of ASCII letters and digits and of non-ASCII characters."""
    return data.translate(_WORD_BYTES).split()


def block_hash(words: list[bytes]) -> int:
    return crc32(b" ".join(words))


@dataclass
class Patterns:
    """All windows of one length, as flat arrays: a few dozen bytes for each.

    ``shift`` says for each slot of a block's hash how far the search may jump.
    ``keys`` joins the hashes of a window's last and first block, in order;
    ``first``, ``past`` and ``item`` say where the window stands in ``text`` and
    which item it is from.
    """

    length: int
    block: int
    shift: bytes
    text: bytes
    keys: np.ndarray
    first: np.ndarray
    past: np.ndarray
    item: np.ndarray
    names: list[str]


def search_tables(items: Iterable[tuple[str, bytes]], window: int = WINDOW) -> list[Patterns]:
    """The tables for each window length in use.

    An item of fewer words than ``window`` is one window as it stands; an item
    without words has none.
    """
    by_length: dict[int, list[tuple[str, list[bytes]]]] = {}
    for name, data in dict.fromkeys(items):
        words = words_of(data)
        if words:
            by_length.setdefault(min(window, len(words)), []).append((name, words))
    return [_patterns(length, found) for length, found in sorted(by_length.items())]


def _patterns(length: int, items: list[tuple[str, list[bytes]]]) -> Patterns:
    block = min(2, length)
    blocks, sizes, counts = array("Q"), array("q"), []
    for _, words in items:
        counts.append(len(words))
        sizes.extend(len(w) + 1 for w in words)
        # An item has fewer blocks than words; the last places stay unused.
        blocks.extend(block_hash(words[i : i + block]) for i in range(len(words)))
    hashes = np.frombuffer(blocks, np.uint64)
    ends = np.cumsum(np.frombuffer(sizes, np.int64))
    item = np.repeat(np.arange(len(items), dtype=np.int32), counts)
    start = np.flatnonzero(np.append(item, np.full(length, -1))[length - 1 : len(item) + length - 1] == item)
    slots = 1 << min(MOST_SLOT_BITS, max(8, (8 * len(start)).bit_length()))
    farthest = length - block + 1
    shift = np.full(slots, farthest, np.uint8)
    # The last write stays: blocks nearest to the end of a window come last.
    for at in range(farthest):
        shift[hashes[start + at] & np.uint64(slots - 1)] = farthest - 1 - at
    keys = hashes[start + length - block] << np.uint64(32) | hashes[start]
    order = np.argsort(keys, kind="stable")
    begins = np.append(0, ends[:-1])
    return Patterns(
        length, block, shift.tobytes(), b" ".join(b" ".join(words) for _, words in items), keys[order],
        begins[start][order], ends[start + length - 1][order] - 1, item[start][order], [n for n, _ in items],
    )


def occurrences(words: list[bytes], table: Patterns) -> Iterable[tuple[int, set[str]]]:
    """(first word, item ids) of every window found in ``words``, in order."""
    length, block, shift, text = table.length, table.block, table.shift, table.text
    mask = len(shift) - 1
    end = length
    while end <= len(words):
        last = block_hash(words[end - block : end])
        step = shift[last & mask]
        if step:
            end += step
            continue
        start = end - length
        key = np.uint64(last << 32 | block_hash(words[start : start + block]))
        at = int(np.searchsorted(table.keys, key))
        if at < len(table.keys) and table.keys[at] == key:
            here = b" ".join(words[start:end])
            tests = range(at, int(np.searchsorted(table.keys, key, "right")))
            names = {table.names[table.item[i]] for i in tests if text[table.first[i] : table.past[i]] == here}
            if names:
                yield start, names
        end += 1


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The union of word ranges as separate ranges in order."""
    out: list[tuple[int, int]] = []
    for first, past in sorted(spans):
        if out and first <= out[-1][1]:
            out[-1] = (out[-1][0], max(past, out[-1][1]))
        else:
            out.append((first, past))
    return out


def find_benchmark_words(
    docs: DataFrame,
    benchmark: DataFrame,
    keep: list[str] | None = None,
    pass_bytes: int = PASS_BYTES,
) -> DataFrame:
    """Append what each document shares with the benchmark.

    New columns: ``n_words``, ``hit_spans`` (word ranges inside found windows,
    first word and past the last), ``n_hit`` (words in them) and ``items`` (the
    ids of the items found, as sorted distinct strings).  A null text has no
    words, a null id counts as the item ``null``, and an item repeated in the
    benchmark counts once.  ``keep`` names the document columns to carry along.

    The tables of one pass hold ``pass_bytes`` of benchmark text at most, so
    what is sent to the tasks is bounded; a larger benchmark takes more passes,
    each adding to what the earlier ones found.
    """
    text = F.col("text").cast("string")
    total = benchmark.agg(F.sum(F.octet_length(text))).first()[0] or 0
    passes = 1 + int(total) // pass_bytes
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(passes))
    kept = [c for c in (keep or docs.columns) if c not in ("n_words", "n_hit", "hit_spans", "items")]
    found = docs.select(*dict.fromkeys([*kept, "text"])).withColumns(
        {
            "_spans": F.lit(None).cast("array<struct<first:bigint,past:bigint>>"),
            "_items": F.lit(None).cast("array<string>"),
        }
    )
    for n in range(passes):
        rows = benchmark.where(part == n).select(F.col("item_id").cast("string"), text).collect()
        tables = search_tables(("null" if r[0] is None else r[0], (r[1] or "").encode()) for r in rows)

        def make(tables=tables):
            def search(data: bytes, spans: list | None, items: list | None) -> tuple:
                words = words_of(data)
                ranges = [(s["first"], s["past"]) for s in spans or ()]
                names = set(items or ())
                for table in tables:
                    for start, found_items in occurrences(words, table):
                        ranges.append((start, start + table.length))
                        names.update(found_items)
                whole = [{"first": a, "past": b} for a, b in merged(ranges)]
                return len(words), whole, sorted(names)

            return search

        found = with_text_values(
            found,
            "text",
            "n_words bigint, _spans array<struct<first:bigint,past:bigint>>, _items array<string>",
            make,
            keep=kept if n == passes - 1 else [*kept, "text"],
            also=("_spans", "_items"),
        )
        if n < passes - 1:
            found = found.checkpoint()
    n_hit = F.aggregate(
        "_spans", F.lit(0).cast("bigint"), lambda total, s: total + s["past"] - s["first"]
    )
    return found.select(
        *kept,
        "n_words",
        n_hit.alias("n_hit"),
        F.col("_spans").alias("hit_spans"),
        F.array_sort("_items").alias("items"),
    )
