"""Nearest neighbours of query vectors, found through one-bit codes.

Every vector is taken relative to a centre, scaled to length one, randomly
rotated and reduced to the signs of its coordinates.  The signs and two numbers
per vector, its distance from the centre and how well the signs match it,
estimate its inner product with a query.  The estimate has a known error bound,
so exact distances are needed only for vectors that may still be among the
nearest.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Width of the error bound in standard deviations.
CONFIDENCE = 4.0
# Queries sent to all tasks at a time; with the vectors' length this bounds the broadcast.
QUERY_ROWS = 8192
# Vectors compared with all queries of a pass at a time.
ROWS = 512
# Exact distances computed at a time.
PAIRS = 1 << 16


def usable(vectors: DataFrame, identity: str, vector: str) -> DataFrame:
    """(id, v) of the vectors without null or non-finite components that are not all zero."""
    v = F.col(vector).cast("array<double>")
    finite = F.forall(v, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    return vectors.where(
        F.col(identity).isNotNull() & v.isNotNull() & finite & F.exists(v, lambda x: x != 0)
    ).select(F.col(identity).cast("bigint").alias("id"), v.alias("v"))


def rotation(size: int, seed: int = 5) -> np.ndarray:
    """A random orthogonal matrix."""
    return np.linalg.qr(np.random.default_rng(seed).standard_normal((size, size)))[0]


def encode(x: np.ndarray, centre: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, ...]:
    """Packed signs, distance from the centre and match of the signs, for rows of ``x``."""
    away = x - centre
    length = np.linalg.norm(away, axis=1)
    turned = (away / np.maximum(length, 1e-300)[:, None]) @ turn
    match = np.abs(turned).sum(axis=1) / np.sqrt(x.shape[1])
    return np.packbits(turned > 0, axis=1), length, np.maximum(match, 1e-9)


def distance_bounds(
    codes: tuple[np.ndarray, ...], away: np.ndarray, turned: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Lower and upper bounds of squared distances, rows by queries.

    ``away`` holds the queries' distances from the centre, ``turned`` their
    rotated directions.
    """
    packed, length, match = codes
    size = turned.shape[1]
    signs = np.unpackbits(packed, axis=1)[:, :size].astype(np.float32) * 2 - 1
    inner = (signs @ turned.T.astype(np.float32)) / np.sqrt(size) / match[:, None]
    error = CONFIDENCE * np.sqrt(np.maximum(1 - match**2, 0) / match**2 / max(1, size - 1))
    scale = 2 * length[:, None] * away[None, :]
    middle = length[:, None] ** 2 + away[None, :] ** 2 - scale * inner
    # The added term covers rounding in single precision.
    slack = scale * (error[:, None] + 1e-4)
    return middle - slack, middle + slack


def exact_distances(x: np.ndarray, queries: np.ndarray, r: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Euclidean distances between ``x[r]`` and ``queries[q]``."""
    distance = np.empty(len(r))
    for at in range(0, len(r), PAIRS):
        some = slice(at, at + PAIRS)
        distance[some] = np.sqrt(np.square(x[r[some]] - queries[q[some]]).sum(axis=1))
    return distance


def closest(query: np.ndarray, distance: np.ndarray, found: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` nearest of each query, ties to the smaller id, in order."""
    order = np.lexsort((found, distance, query))
    q = query[order]
    first = np.searchsorted(q, q)
    return order[np.arange(len(q)) - first < k]


def nearest(
    vectors: DataFrame, queries: DataFrame, k: int = 10, query_rows: int = QUERY_ROWS
) -> DataFrame:
    """The ``k`` nearest vectors of each query by Euclidean distance.

    Both tables have ``id`` and ``v`` as ``usable`` returns them.  Returns
    query_id, rank (from 1), vec_id and score, the exact distance.  A vector is
    no neighbour of a query with its own id; vectors of another length than the
    query's take no part; with fewer than ``k`` candidates all are returned.

    Queries go to the tasks ``query_rows`` at a time.  Each task codes its
    vectors, compares them with those queries and returns its ``k`` nearest, so
    vectors are never shuffled.  The codes are relative to the mean of the
    queries of the pass.  With several passes each is checkpointed and its queries
    are released before the next, so their number does not add up anywhere.
    """
    spark = vectors.sparkSession
    passes = 1 + queries.count() // query_rows
    part = F.pmod(F.xxhash64("id"), F.lit(passes))
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    results = []
    for n in range(passes):
        rows = queries.where(part == n).collect()
        by_size: dict[int, tuple] = {}
        for size in sorted({len(r["v"]) for r in rows}):
            ids = np.array([r["id"] for r in rows if len(r["v"]) == size])
            exact = np.array([r["v"] for r in rows if len(r["v"]) == size])
            centre, turn = exact.mean(axis=0), rotation(size)
            away = np.linalg.norm(exact - centre, axis=1)
            turned = ((exact - centre) / np.maximum(away, 1e-300)[:, None]) @ turn
            by_size[size] = (ids, exact, centre, turn, away, turned)
        shared = spark.sparkContext.broadcast(by_size)

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            best = {s: [np.empty(0, t) for t in (np.int64, np.float64, np.int64)] for s in shared.value}
            limit = {s: np.full(len(q[0]), np.inf) for s, q in shared.value.items()}
            for batch in batches:
                lists = batch.column("v")
                sizes = lists.value_lengths().to_numpy()
                values = lists.flatten().to_numpy()
                starts = np.cumsum(sizes) - sizes
                ids = batch.column("id").to_numpy()
                for size, (query_ids, exact, centre, turn, away, turned) in shared.value.items():
                    rows = np.flatnonzero(sizes == size)
                    for some in np.split(rows, range(ROWS, len(rows), ROWS)):
                        if not len(some):
                            continue
                        x = values[starts[some][:, None] + np.arange(size)]
                        low, high = distance_bounds(encode(x, centre, turn), away, turned)
                        high[ids[some][:, None] == query_ids[None, :]] = np.inf
                        if len(some) > k:
                            within = np.partition(high, k - 1, axis=0)[k - 1]
                            limit[size] = np.minimum(limit[size], within)
                        r, q = np.nonzero(low <= limit[size][None, :])
                        other = ids[some][r] != query_ids[q]
                        r, q = r[other], q[other]
                        distance = exact_distances(x, exact, r, q)
                        old = best[size]
                        merged = [np.concatenate(p) for p in zip(old, (q, distance, ids[some][r]), strict=True)]
                        keep = closest(*merged, k)
                        best[size] = [m[keep] for m in merged]
                        # The k-th exact distance so far is a sharper limit.
                        q, distance = best[size][:2]
                        full = np.bincount(q, minlength=len(query_ids)) == k
                        last = np.zeros(len(query_ids))
                        np.maximum.at(last, q, distance)
                        limit[size][full] = np.minimum(limit[size][full], last[full] ** 2 * (1 + 1e-12))
            for size, (q, distance, found) in best.items():
                yield pa.RecordBatch.from_arrays(
                    [pa.array(shared.value[size][0][q]), pa.array(found), pa.array(distance)],
                    names=["query_id", "vec_id", "score"],
                )

        found = (
            vectors.mapInArrow(search, "query_id bigint, vec_id bigint, score double")
            .withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score")
        )
        if passes > 1:
            found = found.checkpoint()
            shared.destroy()
        results.append(found)
    return reduce(DataFrame.union, results)
