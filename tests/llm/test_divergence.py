"""Source distances against plain counting with Python integers, on made-up documents."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from playmart.llm import divergence

SCHEMA = "text string, lang string, source string, term string, p string"


def made_up_docs() -> list[tuple]:
    rng = random.Random(9)
    rows = [(None, "en", "a", "", ""), ("", "xx", "b", "", ""), ("Once", "xx", None, "", ""), ("é É ß", None, None, "", "")]
    for lang in ("en", "de", None):
        words = ["".join(rng.choices("abcdefgéüÉ", k=rng.randint(1, 3))) for _ in range(150)]
        for source in ("a", "b", "ü", "z", None):
            mine = words[:: rng.randint(1, 3)]
            for _ in range(rng.randint(3, 25)):
                text = rng.choice((" ", "-", "7")).join(w.upper() if rng.random() < 0.1 else w for w in rng.choices(mine, k=40))
                rows.append((text, lang, source, "", ""))
    return rows + rows[10:14] + [("the " * 30_000, "en", "z", "", "")]


def plain_divergence(rows, least_docs, top):
    terms = defaultdict(Counter)
    having = defaultdict(Counter)
    for text, lang, source, *_ in rows:
        lang, source = lang or "", source or ""
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        found = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lowered)
        terms[lang, source].update(found)
        having[lang].update(set(found))
    result = set()
    for lang in having:
        kept = [t for t, n in having[lang].items() if n >= least_docs]
        sources = {s: c for (l, s), c in terms.items() if l == lang}
        whole = sum(sources.values(), Counter())

        def shares(counts, kept=kept):
            total = sum(counts[t] for t in kept)
            return {t: 1 + 10**9 * (counts[t] + 2) // (total + 2 * len(kept)) for t in kept}

        p, q = {s: shares(c) for s, c in sources.items()}, shares(whole)
        for s in sources:
            pairs = [(-sum((p[s][t] - p[o][t]) ** 2 // (p[s][t] + p[o][t]) for t in kept), o) for o in sources if o != s]
            marks = [(-((p[s][t] - q[t]) ** 2 // (p[s][t] + q[t])), t) for t in kept if sources[s][t] and p[s][t] > q[t]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(marks)[:top])):
                result |= {(lang, s, part, item, -value, i) for i, (value, item) in enumerate(items, 1)}
    return result


@pytest.mark.parametrize(("slice_terms", "block_sources"), [(2048, 64), (5, 2)])
def test_distances_match_plain_counting(spark, monkeypatch, slice_terms, block_sources):
    monkeypatch.setattr(divergence, "SLICE_TERMS", slice_terms)
    monkeypatch.setattr(divergence, "BLOCK_SOURCES", block_sources)
    rows = made_up_docs()
    found = divergence.source_divergence(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    expected = plain_divergence(rows, 10, 10)
    assert {tuple(r) for r in found} == expected
    assert len(found) == len(expected)


def test_an_empty_table_gives_no_rows(spark):
    assert divergence.source_divergence(spark.createDataFrame([], SCHEMA)).count() == 0
