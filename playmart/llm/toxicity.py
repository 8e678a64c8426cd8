"""Score texts for toxicity with a linear classifier over character n-grams.

Features say which n-grams occur in a text.  Each is scaled by its naive Bayes
log-count ratio, the log of how much more often it occurs in toxic texts, and a
logistic regression learns the weights of the scaled features.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.llm.texts import with_text_values

# The shortest and the longest n-gram.  Languages that build long words need the
# longer ones: the first letters of an insult are often a common stem.
SIZES = (3, 7)
TABLE_BITS = 22
BLOCK = 1 << 14
PIECE = 1 << 20


def ngram_slots(data: bytes) -> Iterator[np.ndarray]:
    """Hash slots of the character n-grams of a lower-cased text, with repeats.

    Runs of white space count as one space.  A long text comes in overlapping
    pieces, so the slots' memory does not grow with its length.
    """
    line = f" {' '.join(data.decode('utf-8', 'replace').lower().split())} "
    for start in range(0, len(line), PIECE):
        piece = line[start : start + PIECE + SIZES[-1] - 1].encode("utf-32-le")
        letters = np.frombuffer(piece, np.uint32) * np.uint64(0x9E3779B97F4A7C15)
        mixed = letters
        for size in range(2, SIZES[-1] + 1):
            mixed = mixed[:-1] * np.uint64(0xD6E8FEB86659FD93) + letters[size - 1 :]
            if size >= SIZES[0]:
                yield (mixed >> np.uint64(64 - TABLE_BITS)).view(np.int64)


@dataclass
class Model:
    """Weights of the chosen n-gram slots: ``column`` maps a slot to them, -1 to none."""

    column: np.ndarray
    weights: np.ndarray
    bias: float

    def present(self, data: bytes) -> np.ndarray:
        """Which chosen features occur in the text."""
        found = np.zeros(len(self.weights) + 1, bool)
        for slots in ngram_slots(data):
            found[self.column[slots]] = True
        return found[:-1]

    def score(self, data: bytes) -> float:
        """Probability that the text is toxic."""
        z = self.bias + float(self.weights[self.present(data)].sum())
        return float(1 / (1 + np.exp(-np.clip(z, -500, 500))))


def log_ratio(counts: np.ndarray, texts: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Log-count ratio of n-grams, and how well each tells the classes apart.

    ``counts`` has a row for other texts and one for toxic ones, ``texts`` the
    number of texts of each.  The gain is the ratio times how often it applies.
    """
    rate = [(c + 1) / (n + 2) for c, n in zip(counts, texts, strict=True)]
    ratio = np.log(rate[1] / rate[0])
    return ratio, np.abs(ratio) * np.abs(rate[1] - rate[0])


def occurrence_counts(sample: DataFrame, texts: list[int], features: int) -> tuple[np.ndarray, np.ndarray]:
    """Slots of n-grams, and how many other and how many toxic texts contain each.

    Tasks count for themselves and return their counts in blocks of slots, which
    are added up on Spark.  Of each block the ``features`` slots with the largest
    gain come back, and the most frequent one of each class.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = np.zeros((2, 1 << TABLE_BITS), np.int32)
        seen = np.zeros(1 << TABLE_BITS, bool)
        for batch in batches:
            data = batch.column("text").cast(pa.binary())
            for i, toxic in enumerate(batch.column("toxic").to_pylist()):
                for slots in ngram_slots(data[i].as_py() or b""):
                    seen[slots] = True
                found = np.flatnonzero(seen)
                texts[toxic, found] += 1
                seen[found] = False
        blocks = texts.reshape(2, -1, BLOCK)
        used = np.flatnonzero(blocks.any(axis=(0, 2)))
        yield pa.RecordBatch.from_arrays(
            [pa.array(used, pa.int32()), pa.array([blocks[:, b].tobytes() for b in used], pa.binary())],
            names=["block", "counts"],
        )

    def add(key: tuple, table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(c.as_py(), np.int32).astype(np.int64) for c in table["counts"]).reshape(2, BLOCK)
        _, gain = log_ratio(total, texts)
        best = np.union1d(np.argsort(-gain, kind="stable")[:features], total.argmax(axis=1))
        found = np.vstack([best + key[0].as_py() * BLOCK, total[:, best]])
        return pa.table({"found": pa.array([found.tobytes()], pa.binary())})

    counted = sample.mapInArrow(count, "block int, counts binary")
    rows = counted.groupBy("block").applyInArrow(add, "found binary").collect()
    found = [np.frombuffer(r["found"], np.int64).reshape(3, -1) for r in rows]
    slots, *counts = np.hstack([np.zeros((3, 0), np.int64), *found])
    order = np.argsort(slots)
    return slots[order], np.array(counts)[:, order]


def fit_weights(
    x: np.ndarray, y: np.ndarray, penalty: float = 1.0, steps: int = 15
) -> tuple[np.ndarray, float]:
    """Logistic regression with an L2 penalty, by Newton's method."""
    x = np.hstack([x, np.ones((len(x), 1), np.float32)])
    w = np.zeros(x.shape[1])
    keep = np.append(np.full(x.shape[1] - 1, penalty), 1e-6)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w.astype(np.float32), -30, 30).astype(np.float64)))
        slope = x.T @ (p - y).astype(np.float32) + keep * w
        root = np.sqrt(np.maximum(p * (1 - p), 1e-6)).astype(np.float32)
        curve = np.diag(keep)
        for start in range(0, len(x), 4096):
            some = x[start : start + 4096] * root[start : start + 4096, None]
            curve += some.T @ some
        step = np.linalg.solve(curve, slope)
        w -= step
        if np.abs(step).max() < 1e-3:
            break
    return w[:-1], float(w[-1])


def train(
    docs: DataFrame,
    labels: DataFrame,
    rows_per_class: int = 10_000,
    features: int = 1024,
) -> Model:
    """Learn from documents whose ``doc_id`` has a ``toxic`` label of 0 or 1.

    At most ``rows_per_class`` labelled rows of each class are used, those
    lowest in a hash order of their ids; the classes' shares among all labels
    set the bias.  Rows with a null label are left out.  Without examples of
    both classes every text gets the smoothed share of toxic labels as its score,
    0.25 if there are none.
    """
    known = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull())
    count = {r[0]: r[1] for r in known.groupBy("toxic").count().collect()}
    order = F.xxhash64("doc_id", F.lit(3))
    chosen = [
        known.where(F.col("toxic") == c).select("doc_id", "toxic").orderBy(order, "doc_id").limit(rows_per_class)
        for c in (0, 1)
    ]
    # Two columns of 2 * rows_per_class rows at most.
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen[0].union(chosen[1])), "doc_id")
    have = [min(count.get(c, 0), rows_per_class) for c in (0, 1)]
    slots, counts = occurrence_counts(sample, have, features)
    column = np.full(1 << TABLE_BITS, -1, np.int16)
    if not counts.any(axis=1).all():
        share = (count.get(1, 0) + 0.5) / (sum(count.values()) + 2)
        return Model(column, np.zeros(0, np.float32), float(np.log(share / (1 - share))))
    ratio, gain = log_ratio(counts, have)
    best = np.argsort(-gain, kind="stable")[:features]
    column[slots[best]] = np.arange(len(best))
    scale = ratio[best].astype(np.float32)
    finder = Model(column, np.zeros(len(best), np.float32), 0.0)
    packed = with_text_values(
        sample, "text", "bits binary",
        lambda: lambda data: (np.packbits(finder.present(data)).tobytes(),), keep=["doc_id", "toxic"],
    ).select("toxic", "bits").collect()
    bits = np.frombuffer(b"".join(r["bits"] for r in packed), np.uint8).reshape(len(packed), -1)
    x = np.unpackbits(bits, axis=1)[:, : len(best)] * scale
    y = np.array([r["toxic"] for r in packed], np.float32)
    weights, bias = fit_weights(x, y)
    shares = np.log(count[1] / count[0]) - np.log(have[1] / have[0])
    return Model(column, weights * scale, bias + float(shares))


def with_score(docs: DataFrame, model: Model, keep: list[str] | None = None) -> DataFrame:
    """Append ``score``, the probability that ``text`` is toxic; a null text is empty."""
    return with_text_values(
        docs, "text", "score double", lambda: lambda data: (model.score(data),), keep
    )


def fold(doc_id: str | Column, folds: int = 5) -> Column:
    """A stable fold number from the document's id, for held-out checks."""
    column = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.crc32(column.cast("string").cast("binary")) % folds
