"""Corpus-wide counts of hashed items, handed back to the documents that asked.

Jobs over n-grams or text windows have nearly as many items as the corpus has
words, too many for a row each.  Documents are therefore gathered into chunks.
A chunk sends each of its distinct items once, as sorted 64-bit hashes packed by
hash range; each range adds up the counts of all chunks and answers with a plain
array in the same order, so the hashes never travel back.  All parts are bounded:
a chunk by its bytes of text, a range by its share of the hashes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.llm.texts import with_text_values

# Text in a chunk, on average.
CHUNK_BYTES = 12 << 20
ASKED = "kind int, part int, chunk int, size bigint, items binary, counts binary"
ANSWERED = "kind int, part int, chunk int, size bigint, used bigint, sums array<bigint>, totals binary"


def pack(numbers: np.ndarray) -> bytes:
    """Compress integers by the planes of their bytes."""
    raw = np.ascontiguousarray(numbers, np.uint64).view(np.uint8).reshape(-1, 8)
    return pa.compress(np.ascontiguousarray(raw.T).tobytes(), codec="zstd", asbytes=True)


def unpack(data: bytes, size: int) -> np.ndarray:
    """The integers that ``pack`` compressed."""
    raw = pa.decompress(data, size * 8, codec="zstd", asbytes=True)
    return np.ascontiguousarray(np.frombuffer(raw, np.uint8).reshape(8, -1).T).view(np.uint64).ravel()


def chunked(
    docs: DataFrame, columns: list[str], chunk_bytes: int = CHUNK_BYTES, apart: Column | None = None
) -> tuple[DataFrame, int]:
    """The documents with their ``chunk`` and compressed text, and the number of chunks.

    A chunk is chosen by a hash of ``doc_id`` and ``text``.  Rows for which
    ``apart`` holds get chunks of their own, numbered from the number returned
    on.  ``text_of`` gives the texts back as UTF-8 bytes; null is empty.
    """
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    chunks = 1 + int(total) // chunk_bytes
    place = F.xxhash64("doc_id", "text")
    chunk = F.pmod(place, F.lit(chunks))
    if apart is not None:
        chunk = F.when(apart, chunks + F.pmod(place, F.lit(1 + chunks // 8))).otherwise(chunk)
    packed = with_text_values(
        docs.withColumn("chunk", chunk.cast("int")),
        "text",
        "size bigint, packed binary",
        lambda: lambda data: (len(data), pa.compress(data, codec="zstd", asbytes=True)),
        keep=["chunk", *columns],
    )
    return packed, chunks


def text_of(table: pa.Table) -> Iterator[bytes]:
    """The texts of a chunk's rows, one at a time."""
    for size, packed in zip(table["size"], table["packed"], strict=True):
        yield pa.decompress(packed.as_py(), size.as_py(), codec="zstd", asbytes=True)


def ask(
    kind: int, chunk: int, parts: int, items: np.ndarray, *counts: np.ndarray
) -> Iterable[tuple]:
    """Rows that ask for the totals of sorted distinct ``items``.

    ``counts`` are the chunk's own contributions, one array for each total.
    """
    ranges = (items >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)
    cuts = np.searchsorted(ranges, np.arange(parts + 1))
    for part in range(parts):
        a, b = cuts[part], cuts[part + 1]
        if b > a:
            steps = np.diff(items[a:b], prepend=np.uint64(0))
            own = np.concatenate([c[a:b] for c in counts])
            yield kind, part, chunk, int(b - a), pack(steps), pack(own)


def asked(rows: Iterable[tuple]) -> pa.Table:
    """The rows of ``ask`` as a table with the columns of ``ASKED``."""
    names = ("kind", "part", "chunk", "size", "items", "counts")
    kinds = (pa.int32(), pa.int32(), pa.int32(), pa.int64(), pa.binary(), pa.binary())
    columns = list(zip(*rows, strict=True)) or [()] * len(names)
    return pa.table({n: pa.array(c, t) for n, c, t in zip(names, columns, kinds, strict=True)})


def answer(questions: DataFrame, width: int = 1) -> DataFrame:
    """Totals over all chunks for each row of questions, in the order of its items.

    ``width`` is the number of counts given for each item.  Every row also has,
    for its whole range, ``used``, the number of items whose first total is not
    0, and ``sums``, the sum of each total.
    """

    def add(table: pa.Table) -> pa.Table:
        sizes = table["size"].to_pylist()
        packed = zip(table["items"], sizes, strict=True)
        items = [np.cumsum(unpack(i.as_py(), n), dtype=np.uint64) for i, n in packed]
        distinct, place = np.unique(np.concatenate(items), return_inverse=True)
        del items
        packed = zip(table["counts"], sizes, strict=True)
        own = np.hstack([unpack(c.as_py(), n * width).reshape(width, n) for c, n in packed])
        totals = np.vstack(
            [np.bincount(place, row.astype(np.float64), len(distinct)) for row in own]
        ).astype(np.uint64)
        ends = np.cumsum(sizes)
        spans = zip(ends, sizes, strict=True)
        used = [int(np.count_nonzero(totals[0]))] * len(sizes)
        sums = [totals.sum(axis=1).tolist()] * len(sizes)
        return pa.table(
            {
                **{c: table[c] for c in ("kind", "part", "chunk", "size")},
                "used": pa.array(used, pa.int64()),
                "sums": pa.array(sums, pa.list_(pa.int64())),
                "totals": pa.array([pack(totals[:, place[e - n : e]].ravel()) for e, n in spans], pa.binary()),
            }
        )

    return questions.groupBy("kind", "part").applyInArrow(add, ANSWERED)


def totals_of(answers: pa.Table, kind: int, width: int) -> np.ndarray:
    """A chunk's totals for all its items of one kind, ``width`` rows in item order."""
    rows = [r for r in answers.select(["kind", "part", "size", "totals"]).to_pylist() if r["kind"] == kind]
    rows.sort(key=lambda r: r["part"])
    if not rows:
        return np.zeros((width, 0), np.uint64)
    return np.hstack([unpack(r["totals"], r["size"] * width).reshape(width, -1) for r in rows])


def per_chunk(
    docs: DataFrame, work: Callable[..., pa.Table], schema: str, answers: DataFrame | None = None
) -> DataFrame:
    """Apply ``work`` to the documents of each chunk, with the chunk's answers if given."""
    groups = docs.groupBy("chunk")
    if answers is None:
        return groups.applyInArrow(work, schema)
    matched = groups.cogroup(answers.groupBy("chunk"))
    return matched.applyInArrow(lambda left, right: work(left, right), schema)
