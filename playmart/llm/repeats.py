"""Remove passages that occur more than once in a corpus, byte for byte.

A rolling hash picks trigger positions that depend on nearby bytes only: the
trigger of a passage is its gram with the smallest hash.  All passages with the
same trigger follow each other and form a phrase, so every text is a sequence of
phrases that repeats wherever the text repeats.  The corpus is then compared in
order of effort.  A phrase whose trigger occurs in no other phrase is a repeat as
a whole or not at all, depending on whether the phrase occurs again; single
passages are compared only in the phrases left, those at the edges of repeated
text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playmart.llm.lookup import (
    ASKED,
    CHUNK_BYTES,
    answer,
    ask,
    asked,
    chunked,
    per_chunk,
    text_of,
    totals_of,
)

TRIGGERS, PHRASES, PASSAGES = 0, 1, 2
GRAM = 32
# Short texts are hashed together up to this many bytes.
PIECE = 1 << 20
BASE = 0x5851F42D4C957F2D
VALUES = np.random.default_rng(17).integers(0, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
REPEATS = "n_bytes bigint, removed array<struct<first:bigint,past:bigint>>, kept binary"


def powers(base: int, n: int) -> np.ndarray:
    """base ** 0, base ** 1, ... modulo 2 ** 64."""
    factors = np.full(n, base % (1 << 64), np.uint64)
    factors[0] = 1
    return np.cumprod(factors)


def scramble(x: np.ndarray) -> np.ndarray:
    """Spread polynomial hashes, whose low bits are weak, over all bits."""
    x = (x ^ x >> np.uint64(32)) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ x >> np.uint64(29)


class Piece:
    """Some texts of a chunk, one after the other, and the phrases in them."""

    def __init__(self, texts: list[bytes], length: int, up: np.ndarray, down: np.ndarray) -> None:
        self.texts, self.length, self.down = texts, length, down
        data = np.frombuffer(b"".join(texts), np.uint8)
        n = len(data)
        self.prefix = np.zeros(n + 1, np.uint64)
        np.cumsum(VALUES[data] * up[:n], out=self.prefix[1:])
        sizes = np.array([len(t) for t in texts])
        ends = np.cumsum(sizes)
        inside = [np.arange(e - s, e - length + 1) for e, s in zip(ends, sizes, strict=True) if s >= length]
        if not inside:
            self.first = self.past = self.trigger = np.empty(0, np.int64)
            self.gram = self.phrase = np.empty(0, np.uint64)
            return
        starts = np.concatenate(inside)
        grams = self.hashes(np.arange(n - GRAM + 1), GRAM)
        # The hash decides and, between equal grams, the earlier position.
        ranked = (grams >> np.uint64(32) << np.uint64(32)) | np.arange(len(grams), dtype=np.uint64)
        trigger = smallest_in_window(ranked, length - GRAM + 1)[starts] & np.uint64(0xFFFFFFFF)
        begins = np.append(True, (trigger[1:] != trigger[:-1]) | (np.diff(starts) != 1))
        at = np.flatnonzero(begins)
        self.first = starts[at]
        self.past = starts[np.append(at[1:], len(starts)) - 1] + 1
        self.gram = grams[trigger[at].astype(np.int64)]
        self.phrase = self.hashes(self.first, self.past - self.first + length - 1)

    def hashes(self, starts: np.ndarray, size: int | np.ndarray) -> np.ndarray:
        """Hashes of the byte strings of ``size`` bytes from each start."""
        raw = (self.prefix[starts + size] - self.prefix[starts]) * self.down[starts]
        return scramble(raw + np.asarray(size).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))

    def starts_in(self, chosen: np.ndarray) -> np.ndarray:
        """The first bytes of all passages in the chosen phrases."""
        first, size = self.first[chosen], (self.past - self.first)[chosen]
        return np.repeat(first - (np.cumsum(size) - size), size) + np.arange(size.sum())


def smallest_in_window(x: np.ndarray, window: int) -> np.ndarray:
    """The minimum of x[i : i + window] for each i with a whole window."""
    n = len(x)
    padded = np.append(x, np.full(-n % window, np.iinfo(x.dtype).max, x.dtype)).reshape(-1, window)
    ahead = np.minimum.accumulate(padded, axis=1).ravel()
    behind = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[: n - window + 1], ahead[window - 1 : n])


def pieces(texts: Iterator[bytes], length: int) -> list[Piece]:
    """The texts grouped into pieces, in order."""
    groups: list[list[bytes]] = []
    size = PIECE
    for text in texts:
        if size + len(text) > PIECE:
            groups.append([])
            size = 0
        groups[-1].append(text)
        size += len(text)
    longest = max((sum(map(len, g)) for g in groups), default=0) + 1
    up, down = powers(BASE, longest), powers(pow(BASE, -1, 1 << 64), longest)
    return [Piece(g, length, up, down) for g in groups]


def counted(items: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct items, the place of each item among them, and how often each occurs."""
    distinct, place = np.unique(np.concatenate([*items, np.empty(0, np.uint64)]), return_inverse=True)
    return distinct, place, np.bincount(place, minlength=len(distinct))


def phrase_states(found: list[Piece], answers: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """For all phrases of a chunk: whether it occurs again, and whether its trigger does elsewhere.

    Passages in phrases of the second kind may also occur in other phrases.
    """
    _, trigger, _ = counted([p.gram for p in found])
    _, phrase, _ = counted([p.phrase for p in found])
    times = totals_of(answers, PHRASES, 1)[0][phrase]
    return times > 1, totals_of(answers, TRIGGERS, 1)[0][trigger] > times


def passages(found: list[Piece], shared: np.ndarray) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Starts and hashes of the passages in the shared phrases of each piece."""
    cuts = np.cumsum([len(p.first) for p in found])[:-1]
    starts = [p.starts_in(d) for p, d in zip(found, np.split(shared, cuts), strict=True)]
    return starts, [p.hashes(s, p.length) for p, s in zip(found, starts, strict=True)]


def remove_repeats(
    docs: DataFrame, keep: list[str], length: int = 200, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Remove every byte inside a string of ``length`` bytes that also starts elsewhere.

    Elsewhere is any other position in any text, the same one included; strings
    do not reach across texts and are judged before anything is removed.  Beside
    the ``keep`` columns the result has ``n_bytes`` of the UTF-8 text (a null
    text is empty), the ``removed`` byte ranges (first, past the last) and the
    bytes ``kept``, which may begin or end inside a character.
    """
    names = [f"_{i}" for i in range(len(keep))]
    carried = docs.select("doc_id", "text", *[F.col(c).alias(n) for c, n in zip(keep, names, strict=True)])
    texts, chunks = chunked(carried, names, chunk_bytes)

    def ask_phrases(table: pa.Table) -> pa.Table:
        chunk = table["chunk"][0].as_py()
        found = pieces(text_of(table), length)
        rows: list[tuple] = []
        for kind, items in ((TRIGGERS, [p.gram for p in found]), (PHRASES, [p.phrase for p in found])):
            distinct, _, count = counted(items)
            rows += ask(kind, chunk, chunks, distinct, count)
        return asked(rows)

    def ask_passages(table: pa.Table, answers: pa.Table) -> pa.Table:
        found = pieces(text_of(table), length)
        _, shared = phrase_states(found, answers)
        distinct, _, count = counted(passages(found, shared)[1])
        return asked(ask(PASSAGES, table["chunk"][0].as_py(), chunks, distinct, count))

    def remove(table: pa.Table, answers: pa.Table) -> pa.Table:
        found = pieces(text_of(table), length)
        again, shared = phrase_states(found, answers)
        starts, hashes = passages(found, shared)
        _, place, _ = counted(hashes)
        repeated = totals_of(answers, PASSAGES, 1)[0][place] > 1
        cuts = np.cumsum([len(s) for s in starts])[:-1]
        phrase_cuts = np.cumsum([len(p.first) for p in found])[:-1]
        out: dict[str, list] = {"n_bytes": [], "removed": [], "kept": []}
        for piece, at, hit, whole in zip(
            found, starts, np.split(repeated, cuts), np.split(again, phrase_cuts), strict=True
        ):
            change = np.zeros(len(piece.prefix) + 1, np.int64)
            np.add.at(change, at[hit], 1)
            np.add.at(change, at[hit] + length, -1)
            np.add.at(change, piece.first[whole], 1)
            np.add.at(change, piece.past[whole] + length - 1, -1)
            covered = np.cumsum(change) > 0
            begin = 0
            for text in piece.texts:
                inside = covered[begin : begin + len(text)]
                edges = np.flatnonzero(np.diff(inside, prepend=False, append=False)).reshape(-1, 2)
                out["n_bytes"].append(len(text))
                out["removed"].append([{"first": a, "past": b} for a, b in edges.tolist()])
                out["kept"].append(np.frombuffer(text, np.uint8)[~inside].tobytes())
                begin += len(text)
        return pa.table({**{n: table[n] for n in names}, **out})

    phrase_totals = answer(per_chunk(texts, ask_phrases, ASKED)).checkpoint()
    passage_totals = answer(per_chunk(texts, ask_passages, ASKED, phrase_totals)).checkpoint()
    added = T.StructType.fromDDL(REPEATS)
    schema = T.StructType([carried.schema[n] for n in names] + added.fields)
    done = per_chunk(texts, remove, schema, phrase_totals.union(passage_totals))
    return done.toDF(*keep, *added.names)
