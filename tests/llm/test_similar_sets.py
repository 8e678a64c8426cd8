"""Groups by shared n-grams against a comparison of all pairs, on made-up texts."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from playmart.llm import jaccard

SCHEMA = "doc_id bigint, text string, node string, n_shingles string"


def made_up_texts() -> list[str | None]:
    """Families of texts that differ in a few words, of all sizes, some around a shared passage."""
    rng = random.Random(11)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 6))) for _ in range(400)]
    passage = rng.choices(words, k=50)
    texts: list[str | None] = [None, "", " \n\t", "one", "ONE", "two words", "x " * 5000, "x " * 4000]
    texts += [" ".join(map(str, range(start, 60_000))) for start in (0, 3000, 30_000)]
    for length in (3, 5, 9, 10, 11, 13, 16, 20, 33, 60, 61, 150, 700):
        for _ in range(4):
            base = rng.choices(words, k=length)
            if rng.random() < 0.4:
                base += passage
            for _ in range(5):
                copy = list(base)
                for _ in range(rng.randint(0, 1 + length // 40)):
                    at = rng.randrange(len(copy))
                    copy[at : at + rng.randint(0, 1)] = rng.choices(words, k=rng.randint(0, 2))
                texts.append(" ".join(copy))
    return texts + texts[10:40]


def plain_sets(texts, size):
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        size_here = min(size, len(words))
        yield {tuple(words[i : i + size_here]) for i in range(len(words) - size_here + 1)} if words else set()


def plain_groups(sets, percent):
    group = list(range(len(sets)))
    for a, x in enumerate(sets):
        for b in range(a):
            common = len(x & sets[b])
            if x and sets[b] and 100 * common >= percent * len(x | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    return group


@pytest.mark.parametrize(("size", "percent"), [(4, 85), (5, 80), (2, 60), (3, 100)])
def test_groups_match_a_comparison_of_all_pairs(spark, size, percent):
    texts = made_up_texts()
    sets = list(plain_sets(texts, size))
    docs = spark.createDataFrame([(i, t, "n", "s") for i, t in enumerate(texts)], SCHEMA).repartition(3)
    found = {r.doc_id: r for r in jaccard.similar_groups(docs, size, percent).collect()}
    assert [found[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]
    assert [found[i].component_id for i in range(len(texts))] == plain_groups(sets, percent)


def test_a_large_group_of_near_copies_is_not_compared_pair_by_pair(spark, monkeypatch):
    # Made-up copies of one text, most of them changed too much to be linked with each other.
    rng = random.Random(3)
    base = [f"w{n}" for n in range(150)]
    texts = []
    for n in range(600):
        copy = list(base)
        for at in rng.sample(range(150), 1 + n % 9):
            copy[at] = f"x{rng.randrange(10**9)}"
        texts.append(" ".join(copy))
    compared, verified = [], jaccard.verified

    def counted(pairs, *args):
        pairs = pairs.checkpoint()
        compared.append(pairs.count())
        return verified(pairs, *args)

    monkeypatch.setattr(jaccard, "verified", counted)
    docs = spark.createDataFrame([(i, t, "n", "s") for i, t in enumerate(texts)], SCHEMA)
    found = {r.doc_id: r.component_id for r in jaccard.similar_groups(docs, 4, 85).collect()}
    assert [found[i] for i in range(len(texts))] == plain_groups(list(plain_sets(texts, 4)), 85)
    assert sum(compared) < 4 * len(texts)


def test_rows_without_id_and_an_empty_table(spark):
    rows = [(None, "a b c d e f", "", ""), (7, "a b c d e f", "", ""), (7, "a b c d e f", "", ""), (None, None, "", "")]
    found = jaccard.similar_groups(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id or 0, r.n_shingles, r.component_id) for r in found if r.n_shingles) == [(0, 2, 7), (7, 2, 7), (7, 2, 7)]
    assert [r.component_id for r in found if not r.n_shingles] == [None]
    assert jaccard.similar_groups(spark.createDataFrame([], SCHEMA)).count() == 0


def test_similar_sets_share_more_segments_than_either_may_leave_out():
    rng = np.random.default_rng(5)
    for _ in range(2000):
        n, percent = int(rng.integers(4, 400)), int(rng.choice([60, 80, 85, 95]))
        members = rng.integers(0, 2**63, 2 * n).astype(np.uint64)
        grown = int(rng.integers(0, n // 4 + 1))
        a, b = np.unique(members[:n]), np.unique(members[rng.integers(0, 3) : n + grown])
        common = len(np.intersect1d(a, b))
        if 100 * common < percent * (len(a) + len(b) - common) or common == len(a) == len(b):
            continue
        kept = 0
        for band, (low, high) in enumerate(jaccard.size_bands(percent, max(len(a), len(b)))):
            if all(low <= len(s) <= high * 100 // percent for s in (a, b)) and min(len(a), len(b)) <= high:
                alike = np.intersect1d(*(jaccard.signatures(s, band, percent) for s in (a, b)))
                spare = jaccard.segments(low, high, percent)[2]
                kept += (alike % 256 == 0).any() or len(alike) > spare
        assert kept


def test_sketches_never_differ_in_more_bits_than_the_sets_in_members():
    rng = np.random.default_rng(7)
    for _ in range(500):
        members = np.unique(rng.integers(0, 2**63, int(rng.integers(2, 3000))).astype(np.uint64))
        cuts = np.sort(rng.integers(0, len(members) + 1, 2))
        a, b = members[: cuts[1]], members[cuts[0] :]
        words = [np.array(jaccard.sketch(s), np.int64).view(np.uint8) for s in (a, b)]
        bits = int(np.unpackbits(words[0] ^ words[1]).sum())
        assert bits <= len(np.setxor1d(a, b)) and (bits - len(np.setxor1d(a, b))) % 2 == 0
