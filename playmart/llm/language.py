"""Identify the language of web pages from several kinds of evidence.

Character trigrams of labelled documents give the likelihood of a page's text in
each language.  Bayes' rule joins it with the language that the markup declares
and with how common each language is on the page's host.  Hosts with few pages
borrow from their address suffix, and suffixes from all pages.  What a
declaration or a host is worth is learned from the pages themselves, by grouped
sums of their text probabilities.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.llm.texts import LOWER, with_text_values

SLOT_BITS = 14
# Pages whose evidence a parent group adds to a host or suffix.
BORROWED = 5.0
_HIDDEN = re.compile(rb"<(?:(script|style|head)\b|!--)")
_ENDS = {name: re.compile(rb"</" + name + rb"\s*>") for name in (b"script", b"style", b"head")} | {None: re.compile(b"-->")}


def visible(html: bytes) -> bytes:
    """A page without tags, comments and what only programs read; each becomes a space.

    One pass over the page: the end of a kind of element that was not found once
    is not looked for again.
    """
    html = html.translate(LOWER)
    parts, at, endless = [], 0, set()
    while (start := html.find(b"<", at)) >= 0:
        parts.append(html[at:start])
        hidden, end = _HIDDEN.match(html, start), None
        if hidden and hidden[1] not in endless:
            end = _ENDS[hidden[1]].search(html, hidden.end())
            if not end:
                endless.add(hidden[1])
        at = end.end() if end else html.find(b">", start) + 1
        if not at:
            at = start
            break
    return b" ".join([*parts, html[at:]])


def trigram_counts(data: bytes) -> np.ndarray:
    """How often each hash slot of byte trigrams occurs in the lower-cased text."""
    line = b" " + b" ".join(data.translate(LOWER).split()) + b" "
    raw = np.frombuffer(line, np.uint8).astype(np.uint32)
    packed = raw[:-2] << np.uint32(16) | raw[1:-1] << np.uint32(8) | raw[2:] if len(raw) > 2 else raw[:0]
    slots = packed * np.uint32(2654435761) >> np.uint32(32 - SLOT_BITS)
    return np.bincount(slots, minlength=1 << SLOT_BITS)


def train(docs: DataFrame) -> tuple[list[str], np.ndarray]:
    """The languages in ``lang`` and the log-probabilities of trigram slots in each.

    All documents with a language and a text count.  Tasks add up their own
    documents first, so a language with most of the documents costs no more.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            data = batch.column("text").cast(pa.binary())
            for i, lang in enumerate(batch.column("lang").to_pylist()):
                total = sums.setdefault(lang, np.zeros(1 << SLOT_BITS, np.int64))
                total += trigram_counts(data[i].as_py())
        for lang, total in sums.items():
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(used), pa.string()), pa.array(used, pa.int64()), pa.array(total[used])],
                names=["lang", "slot", "n"],
            )

    known = docs.where("lang is not null and text is not null").select("lang", "text")
    rows = (
        known.mapInArrow(count, "lang string, slot bigint, n bigint")
        .groupBy("lang", "slot")
        .agg(F.sum("n").alias("n"))
        .groupBy("lang")
        .agg(F.map_from_entries(F.collect_list(F.struct("slot", "n"))).alias("counts"))
        .orderBy("lang")
        .collect()  # one row per language, with one entry per slot at most
    )
    counts = np.full((len(rows), 1 << SLOT_BITS), 0.5)
    for i, row in enumerate(rows):
        counts[i, list(row["counts"])] += list(row["counts"].values())
    return [r["lang"] for r in rows], np.log(counts / counts.sum(axis=1, keepdims=True))


def _smoothed(n: Column, total: Column, parent: Column) -> Column:
    return (n + F.lit(BORROWED) * parent) / (total + F.lit(BORROWED))


def identify(pages: DataFrame, languages: list[str], slots: np.ndarray) -> DataFrame:
    """One row per page: ``page_id``, ``url``, ``lang``, its ``probability`` and the evidence.

    ``text_lang`` is what the text alone suggests and ``declared`` the language
    code of the html element.  A page without text is judged by the other
    evidence; a null page or address is an empty one.  Ties go to the first
    language in alphabetical order; without languages all results are null.
    """
    if not languages:
        return pages.selectExpr(
            "page_id", "url", "cast(null as string) lang", "cast(null as double) probability",
            "cast(null as string) text_lang", "cast(null as string) declared", "cast(null as string) host",
        )
    every = range(len(languages))
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[a-zA-Z][\w+.-]*://(?:[^/?#]*@)?([^/?#:]*)", 1))
    declared = F.regexp_extract(F.coalesce("html", F.lit("")), r"(?i)<html\b[^<>]*?\blang\s*=\s*[\"']?([a-z]+)", 1)

    def likelihood(data: bytes) -> tuple[list[float]]:
        counts = trigram_counts(visible(data))
        used = np.flatnonzero(counts)
        # Each character is part of three trigrams.
        total = slots[:, used] @ counts[used] / 3
        return ((total - total.max(initial=-np.inf)).tolist(),)

    texts = pages.select("page_id", "url", "html", host.alias("host"), F.lower(declared).alias("declared"))
    read = with_text_values(
        texts, "html", "likely array<double>", lambda: likelihood, keep=["page_id", "url", "host", "declared"]
    ).withColumn("suffix", F.regexp_extract("host", r"([^.]*)$", 1))
    odds = F.transform("likely", F.exp)
    sure = F.transform(odds, lambda x: x / F.aggregate(odds, F.lit(0.0), lambda a, b: a + b))
    read = read.withColumn("sure", sure).checkpoint()

    sums = [F.sum(F.col("sure")[i]).alias(f"n{i}") for i in every]
    again = [F.sum(f"n{i}").alias(f"n{i}") for i in every]
    hosts = read.groupBy("host", "suffix").agg(F.count("*").alias("pages"), *sums)
    suffixes = hosts.groupBy("suffix").agg(F.sum("pages").alias("pages"), *again)
    claims = read.groupBy("declared").agg(*sums)
    total = suffixes.agg(F.sum("pages").alias("pages"), *again).first()
    n_claims = claims.count()
    pages_in_all = total["pages"] or 0
    overall = [((total[f"n{i}"] or 0) + 1) / (pages_in_all + len(languages)) for i in every]
    suffixes = suffixes.select(
        "suffix",
        F.array(*[_smoothed(F.col(f"n{i}"), F.col("pages"), F.lit(overall[i])) for i in every]).alias("on_suffix"),
    )
    hosts = hosts.select("host", F.col("pages").alias("host_pages"), F.array(*[f"n{i}" for i in every]).alias("on_host"))
    claims = claims.select(
        "declared",
        F.array(*[(F.col(f"n{i}") + 0.1) / ((total[f"n{i}"] or 0) + 0.1 * n_claims) for i in every]).alias("claimed"),
    )
    # A page is no evidence about itself: its own share is taken out of its host's.
    scores = [
        F.col("likely")[i]
        + F.log(F.col("claimed")[i])
        + F.log(_smoothed(F.greatest(F.col("on_host")[i] - F.col("sure")[i], F.lit(0.0)), F.col("host_pages") - 1, F.col("on_suffix")[i]))
        for i in every
    ]
    names = F.array(*[F.lit(name) for name in languages])
    best = F.array_max("scores")
    return (
        read.join(hosts, "host")
        .join(suffixes, "suffix")
        .join(claims, "declared")
        .withColumn("scores", F.array(*scores))
        .select(
            "page_id",
            "url",
            F.get(names, F.array_position("scores", best).cast("int") - 1).alias("lang"),
            (1 / F.aggregate("scores", F.lit(0.0), lambda a, x: a + F.exp(x - best))).alias("probability"),
            F.get(names, F.array_position("likely", F.array_max("likely")).cast("int") - 1).alias("text_lang"),
            "declared",
            "host",
        )
    )
