"""Log-probabilities of texts under an interpolated word-bigram model.

The probability of a word mixes its share after the word before it, its share
among all words, and one part in the vocabulary's size.  The mixing weights
depend on how often the word before was seen.  They are learned by expectation
maximisation on held-out training documents, whose own counts are taken out
(deleted interpolation).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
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
from playmart.llm.texts import LOWER

WORDS, PAIRS = 0, 1
# Stands for the end of a text; as a context it is the start of the next one.
END = np.uint64(0x1F83D9ABFB41BD6B)
BUCKETS = 48
# Steps per doubling when probabilities are grouped for learning the weights.
FINE = 4
GROUPS = "bucket bigint, pair_step bigint, word_step bigint, n bigint, pair double, word double"
GROUPED = pa.schema(
    [(c, pa.int64()) for c in ("bucket", "pair_step", "word_step", "n")]
    + [(c, pa.float64()) for c in ("pair", "word")]
)
SCORED = "score double, base_score double, n_tokens bigint, n_known bigint, train_tokens bigint"


def token_hashes(texts: Iterator[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the tokens of all texts, each ending with ``END``, and the texts' lengths."""
    digest = xxhash.xxh64_intdigest
    parts, sizes = [], []
    for data in texts:
        words = data.translate(LOWER).split()
        parts += [np.fromiter(map(digest, words), np.uint64, len(words)), np.array([END])]
        sizes.append(len(words) + 1)
    return np.concatenate(parts) if parts else np.empty(0, np.uint64), np.array(sizes, np.int64)


def contexts(tokens: np.ndarray) -> np.ndarray:
    """The token before each token; before the first of a text it is ``END``."""
    return np.concatenate(([END], tokens[:-1])) if len(tokens) else tokens


def pair_hashes(tokens: np.ndarray) -> np.ndarray:
    """A hash of each token with the one before it."""
    before = contexts(tokens) * np.uint64(0x9E3779B97F4A7C15)
    mixed = (before ^ before >> np.uint64(29) ^ tokens) * np.uint64(0xBF58476D1CE4E5B9)
    return mixed ^ mixed >> np.uint64(32)


def bucket(context_count: np.ndarray) -> np.ndarray:
    """Contexts by the doublings of their count; 0 for unseen ones."""
    return np.frexp(context_count.astype(np.float64))[1]


def added_names() -> list[str]:
    """The columns that ``score_texts`` adds."""
    return T.StructType.fromDDL(SCORED).names


def learn_weights(rows: list, known_words: int, steps: int = 100) -> np.ndarray:
    """Weights of the pair, word and uniform shares for each context bucket.

    ``rows`` group held-out tokens by bucket and by their two shares; each has
    the number of tokens and the mean logarithm (base 2) of either share.
    """
    weights = np.tile([0.4, 0.5, 0.1], (BUCKETS, 1))
    for b in {r["bucket"] for r in rows}:
        group = [r for r in rows if r["bucket"] == b]
        n = np.array([r["n"] for r in group], float)
        shares = np.array(
            [
                [2.0 ** r["pair"], 2.0 ** r["word"], 1 / (known_words + 1)]
                for r in group
            ]
        )
        for _ in range(steps):
            part = shares * weights[b]
            part *= (n / part.sum(axis=1))[:, None]
            weights[b] = (part.sum(axis=0) + 1e-3) / (n.sum() + 3e-3)
    weights[0] = [0, *(weights[0][1:] / weights[0][1:].sum())]
    return weights


def counts_of(table: pa.Table, answers: pa.Table) -> tuple[np.ndarray, ...]:
    """Corpus counts of each token, of the one before it and of the pair, and the texts' lengths.

    Counts come in two rows: all training documents and the held-out ones.
    """
    tokens, lengths = token_hashes(text_of(table))
    distinct, place = np.unique(tokens, return_inverse=True)
    totals = totals_of(answers, WORDS, 2)
    word = totals[:, place]
    start = totals[:, np.searchsorted(distinct, END)]
    before = np.column_stack([start, word[:, :-1]])
    _, place = np.unique(pair_hashes(tokens), return_inverse=True)
    return word, before, totals_of(answers, PAIRS, 2)[:, place], lengths


def score_texts(
    docs: DataFrame,
    learn: Column,
    keep: list[str],
    held_out_share: int = 16,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Log10 probabilities of whole texts, beside the ``keep`` columns.

    The model learns from the rows where ``learn`` holds; about one in
    ``held_out_share`` of them also serve to learn the mixing weights.  Tokens
    are lower-cased runs of characters other than white space, then one end of
    text.  New columns: ``score`` under the model, ``base_score`` under word
    frequencies alone (half a count added to each, and one unseen word),
    ``n_tokens``, ``n_known`` (tokens seen in training) and ``train_tokens``, the
    number of training tokens.  A null text is empty and has the end only.

    The number of distinct pairs grows with the corpus, so no task and no
    machine holds them all; see ``lookup``.
    """
    learns = F.coalesce(learn, F.lit(False))
    held_out = learns & (F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(held_out_share)) == 0)
    names = [f"_{i}" for i in range(len(keep))]
    carried = docs.select(
        "doc_id",
        "text",
        learns.cast("int").alias("learns"),
        held_out.alias("held_out"),
        *[F.col(c).alias(n) for c, n in zip(keep, names, strict=True)],
    )
    texts, chunks = chunked(carried, ["learns", *names], chunk_bytes, F.col("held_out"))

    def count(table: pa.Table) -> pa.Table:
        chunk = table["chunk"][0].as_py()
        tokens, lengths = token_hashes(text_of(table))
        weight = np.repeat(table["learns"].to_numpy(), lengths)
        rows: list[tuple] = []
        for kind, items in ((WORDS, tokens), (PAIRS, pair_hashes(tokens))):
            distinct, place = np.unique(items, return_inverse=True)
            own = np.bincount(place, weight, len(distinct))
            rows += ask(kind, chunk, chunks, distinct, own, own * (chunk >= chunks))
        return asked(rows)

    totals = answer(per_chunk(texts, count, ASKED), width=2).checkpoint()
    # One row for each range of words.
    ranges = totals.where(F.col("kind") == WORDS).groupBy("part").agg(F.first("used"), F.first("sums"))
    facts = ranges.toDF("part", "used", "sums").agg(
        F.sum("used"), F.sum(F.col("sums")[0]), F.sum(F.col("sums")[1])
    ).first()
    known, trained, held = (int(x or 0) for x in facts)

    def group_shares(table: pa.Table, answers: pa.Table) -> pa.Table:
        empty = {"bucket": [], "pair_step": [], "word_step": [], "n": [], "pair": [], "word": []}
        if not len(table):
            return pa.table(empty, schema=GROUPED)
        word, before, pair, _ = counts_of(table, answers)
        word, before, pair = ((c[0] - c[1]).astype(np.float64) for c in (word, before, pair))
        none = -(1 << 12)
        with np.errstate(divide="ignore", invalid="ignore"):
            logs = [np.log2(pair / before), np.log2(word / max(trained - held, 1))]
        logs = [np.where(np.isfinite(x), x, none) for x in logs]
        steps = [np.round(x * FINE).astype(np.int64) for x in logs]
        group = (bucket(before).astype(np.int64) << 40) + (-steps[0] << 20) - steps[1]
        distinct, place = np.unique(group, return_inverse=True)
        n = np.bincount(place)
        return pa.table(
            {
                "bucket": distinct >> 40,
                "pair_step": distinct >> 20 & 0xFFFFF,
                "word_step": distinct & 0xFFFFF,
                "n": n,
                "pair": np.bincount(place, logs[0]),
                "word": np.bincount(place, logs[1]),
            },
            schema=GROUPED,
        )

    held_texts = texts.where(F.col("chunk") >= chunks)
    held_totals = totals.where(F.col("chunk") >= chunks)
    grouped = per_chunk(held_texts, group_shares, GROUPS, held_totals)
    # The number of rows is bounded by the steps, whatever the number of texts.
    rows = (
        grouped.groupBy("bucket", "pair_step", "word_step")
        .agg(F.sum("n").alias("n"), F.sum("pair").alias("pair"), F.sum("word").alias("word"))
        .select("bucket", "n", (F.col("pair") / F.col("n")).alias("pair"), (F.col("word") / F.col("n")).alias("word"))
        .collect()
    )
    weights = learn_weights(rows, known)
    schema = T.StructType([carried.schema[n] for n in names] + T.StructType.fromDDL(SCORED).fields)

    def score(table: pa.Table, answers: pa.Table) -> pa.Table:
        word, before, pair, lengths = counts_of(table, answers)
        word, before, pair = (c[0].astype(np.float64) for c in (word, before, pair))
        mix = weights[bucket(before)]
        likely = mix[:, 0] * pair / np.maximum(before, 1)
        likely += mix[:, 1] * word / max(trained, 1) + mix[:, 2] / (known + 1)
        base = np.log10((word + 0.5) / (trained + 0.5 * (known + 1)))
        first = np.cumsum(lengths) - lengths
        added = {
            "score": np.add.reduceat(np.log10(likely), first),
            "base_score": np.add.reduceat(base, first),
            "n_tokens": lengths,
            "n_known": np.add.reduceat((word > 0).astype(np.int64), first),
            "train_tokens": np.full(len(lengths), trained),
        }
        return pa.table({**{n: table[n] for n in names}, **added})

    return per_chunk(texts, score, schema, totals).toDF(*keep, *list(added_names()))
