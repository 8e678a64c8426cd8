"""Spelling variants against a comparison of all pairs, on made-up words."""

from __future__ import annotations

import random

import pytest

from playmart.llm import spelling


def edits_within_one(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def made_up_words() -> dict[str, int]:
    rng = random.Random(3)
    words = {"a" * 7: 5, "a" * 8: 50, "a" * 9: 500, "a" * 300: 2, "a" * 299 + "b": 90}
    for _ in range(150):
        word = "".join(rng.choices("abcéz", k=rng.randint(7, 14)))
        for _ in range(rng.randint(1, 6)):
            words.setdefault(word, rng.choice((2, 3, 30, 31, 400, 400, 5000)))
            at = rng.randrange(len(word))
            word = word[:at] + rng.choice(("", "a", "é", "ab")) + word[at + rng.randint(0, 1) :]
    return {w: n for w, n in words.items() if len(w) >= 7}


def plain_variants(words: dict[str, int], ratio: int = 10) -> dict[str, tuple]:
    near = {w: [v for v in words if edits_within_one(w, v)] for w in words}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-words[v], v), default=None)
        form[word] = best if best and words[best] >= ratio * words[word] else None
    result = {}
    for word in words:
        root = word
        while form[root]:
            root = form[root]
        result[word] = (form[word], root, words[word], len(near[word]), words.get(form[word]))
    return result


@pytest.mark.parametrize("gathering", [1 << 16, 7])
def test_variants_match_a_comparison_of_all_pairs(spark, monkeypatch, gathering):
    monkeypatch.setattr(spelling, "GATHERING", gathering)
    words = made_up_words()
    found = spelling.spelling_variants(spark.createDataFrame(list(words.items()), "word string, n bigint")).collect()
    assert {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in found} == plain_variants(words)
    assert len(found) == len(words)


def test_counted_words_and_odd_texts(spark):
    texts = ["Cafétéria cafétéria CAFÉTÉRIA", "1cafétéria2", None, "", "short short", "once-upon aaaaaaa " * 9000]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, n int")
    counts = {r.word: r.n for r in spelling.word_counts(docs).collect()}
    assert counts == {"cafétéria": 3, "aaaaaaa": 9000}  # É is not in A-Z, so CAFÉTÉRIA stays another word
    empty = spelling.word_counts(docs.limit(0))
    assert spelling.spelling_variants(empty).count() == 0
