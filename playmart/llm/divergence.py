"""How far the sources of a language differ in the words they use.

The word counts of two sources matter for their distance only through the joint
table of count levels: how many words have level a in one and level b in the
other.  With an indicator column for each source and level, the product of the
matrix with its transpose holds every joint table.  Words are cut into slices of
similar frequency, which have few levels, and sources into blocks, so each
product is small; its entries are whole numbers below the limit to which floating
point is exact.  Each task prices its joint tables and returns one sum a pair.
"""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmart.sources.storage import shared_dir

# Lower-cases A-Z and makes a space of every other ASCII character but a-z.
LETTERS = bytes(b if b > 127 or 97 <= b <= 122 else b + 32 if 65 <= b <= 90 else 32 for b in range(256))
SCALE = 1_000_000_000
# Terms in a slice and sources in a block, on average.
SLICE_TERMS = 2048
BLOCK_SOURCES = 64


def term_counts(docs: DataFrame) -> DataFrame:
    """(lang, source, term, n, docs): occurrences of each term and documents that have it."""

    def count(batches):
        for batch in batches:
            n, having = defaultdict(Counter), defaultdict(Counter)
            for text, lang, source in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                words = text.translate(LETTERS).split()
                n[lang, source].update(words)
                having[lang, source].update(set(words))
            for (lang, source), terms in n.items():
                size = len(terms)
                columns = [
                    pa.array([lang] * size, pa.string()),
                    pa.array([source] * size, pa.string()),
                    pa.array(list(terms), pa.binary()).cast(pa.string()),
                    pa.array(list(terms.values()), pa.int64()),
                    pa.array([having[lang, source][t] for t in terms], pa.int64()),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["lang", "source", "term", "n", "docs"])

    counted = docs.select(F.encode("text", "UTF-8"), "lang", "source").mapInArrow(
        count, "lang string, source string, term string, n bigint, docs bigint"
    )
    return counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def share(n: str, total: str, terms: str) -> Column:
    """Smoothed share of a term in billionths, at least 1; exact for any count."""
    return F.expr(f"1 + ({SCALE}BD * ({n} + 2)) div ({total} + 2 * {terms})")


def difference(p: str, q: str) -> Column:
    """Squared difference of two shares relative to their sum, rounded down."""
    return F.expr(f"(({p} - {q}) * ({p} - {q})) div ({p} + {q})")


def priced_products(rows: pa.Table) -> pa.Table:
    """Distances of the sources of two blocks over one slice of terms.

    ``rows`` has a source's share ``p`` of each ``term`` that it uses, and one row
    without a term that gives its share of terms that it does not use and the number
    of terms in the slice.
    """
    lang = rows["lang"][0].as_py()
    names, source = np.unique(rows["source"].to_numpy(zero_copy_only=False), return_inverse=True)
    p, block = rows["p"].to_numpy(), rows["block"].to_numpy()
    term = rows["term"].combine_chunks().dictionary_encode()
    unused = term.indices.is_null().to_numpy(zero_copy_only=False)
    terms = len(term.dictionary)
    # The last column stands for all terms of the slice that neither block uses.
    shares = np.empty((len(names), terms + 1), np.int64)
    shares[source[unused]] = p[unused, None]
    weight = np.ones((terms + 1, 1), np.float32)
    weight[-1] = pc.max(rows["slice_terms"]).as_py() - terms
    at = term.indices.fill_null(0).to_numpy(zero_copy_only=False)
    shares[source[~unused], at[~unused]] = p[~unused]
    home = np.empty(len(names), np.int64)
    home[source] = block
    # An indicator column for each source and level.
    levels = [np.unique(row, return_inverse=True) for row in shares]
    first = np.concatenate(([0], np.cumsum([len(values) for values, _ in levels])))
    columns = np.zeros((terms + 1, first[-1]), np.float32)
    for start, (_, level) in zip(first, levels, strict=False):
        columns[np.arange(terms + 1), start + level] = 1
    q = np.concatenate([values for values, _ in levels])
    low, high = rows["low"][0].as_py(), rows["high"][0].as_py()
    found = []
    for a in np.flatnonzero(home == low):
        joint = (weight * columns[:, first[a] : first[a + 1]]).T @ columns
        own = levels[a][0][:, None]
        price = (own - q) ** 2 // (own + q)
        sums = np.add.reduceat((joint.astype(np.int64) * price).sum(axis=0), first[:-1])
        for b in np.flatnonzero(home == high):
            found.append((lang, names[a], names[b], int(sums[b])))
            if low != high:
                found.append((lang, names[b], names[a], int(sums[b])))
    types = {"lang": pa.string(), "source": pa.string(), "item": pa.string(), "value": pa.int64()}
    return pa.table({c: pa.array(v, t) for (c, t), v in zip(types.items(), zip(*found, strict=True), strict=True)})


def pair_distances(used: DataFrame, groups: DataFrame) -> DataFrame:
    """(lang, source, item, value) for each ordered pair of sources of a language.

    ``used`` has the kept terms of each source with their share ``p`` and the
    term's count ``n_lang`` in its language; ``groups`` the share ``p`` of terms
    that a source does not use.
    """
    terms = used.select("lang", "term", F.floor(2 * F.log2("n_lang")).cast("int").alias("size")).distinct()
    parts = terms.groupBy("lang", "size").agg((1 + F.floor(F.count("term") / SLICE_TERMS)).cast("int").alias("parts"))
    place = F.pmod(F.hash("term"), F.col("parts")).alias("part")
    terms = terms.join(parts, ["lang", "size"]).select("lang", "term", "size", place)
    slices = terms.groupBy("lang", "size", "part").agg(F.count("term").alias("slice_terms"))
    blocks = groups.groupBy("lang").agg((1 + F.floor((F.count("source") - 1) / BLOCK_SOURCES)).cast("int").alias("blocks"))
    # Every source takes part in every slice, also with terms that it never uses.
    unused = slices.join(groups.withColumn("term", F.lit(None).cast("string")), "lang")
    columns = ["lang", "source", "term", "p", "size", "part", "slice_terms"]
    rows = used.join(terms, ["lang", "term"]).withColumn("slice_terms", F.lit(0).cast("bigint")).select(columns)
    rows = rows.union(unused.select(columns)).join(blocks, "lang")
    rows = (
        rows.withColumn("block", F.pmod(F.hash("source"), "blocks"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("low", F.least("block", "other"))
        .withColumn("high", F.greatest("block", "other"))
    )
    priced = rows.groupBy("lang", "size", "part", "low", "high").applyInArrow(
        priced_products, "lang string, source string, item string, value bigint"
    )
    return priced.where("source <> item").groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def source_divergence(docs: DataFrame, least_docs: int = 10, top: int = 10) -> DataFrame:
    """Distances between the sources of each language and the terms that mark each source.

    A term is a run of letters, counted if ``least_docs`` documents of its
    language have it.  Rows with ``part`` 'pair' give as ``value`` how far the
    source is from each other source (``item``) of the language, the furthest
    first; those with 'term' give the ``top`` terms that the source uses more than
    its language as a whole.  Ties go to the first item by code points.  Null
    texts, languages and sources count as empty ones; a source without terms has
    pairs all the same.  An empty table gives no rows.
    """
    shared_dir(docs.sparkSession)
    docs = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("text", "lang", "source")))
    counts = term_counts(docs).checkpoint()
    kept = (
        counts.groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("n").alias("n_lang"))
        .where(F.col("docs") >= least_docs).drop("docs").checkpoint()
    )
    langs = kept.groupBy("lang").agg(F.sum("n_lang").alias("total_lang"), F.count("term").alias("terms"))
    used = counts.drop("docs").join(kept, ["lang", "term"])
    totals = used.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = (
        docs.select("lang", "source").distinct()
        .join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
        .select("lang", "source", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("total", "total_lang", "terms")))
        .checkpoint()
    )
    used = used.join(groups, ["lang", "source"]).withColumn("p", share("n", "total", "terms")).checkpoint()
    unused = groups.where("terms > 0").select("lang", "source", share("0", "total", "terms").alias("p"))
    measured = pair_distances(used, unused)
    others = groups.select("lang", F.col("source").alias("item"))
    pairs = (
        groups.select("lang", "source").join(others, "lang").where("source <> item")
        .join(measured, ["lang", "source", "item"], "left")
        .select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value"))
    )
    marking = (
        used.withColumn("q", share("n_lang", "total_lang", "terms")).where("p > q")
        .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), difference("p", "q").alias("value"))
    )
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = [part.withColumn("rank", F.row_number().over(order)) for part in (pairs, marking)]
    return ranked[0].union(ranked[1].where(F.col("rank") <= top))
