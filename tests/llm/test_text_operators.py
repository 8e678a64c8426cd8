"""Corpus operators against plain Python versions, on small made-up rows.

The texts include null, empty, very long and repeated ones, and the tables have
extra columns named like results.
"""

from __future__ import annotations

import collections
import math
import random
import re

import pytest
import xxhash
from pyspark.sql import functions as F

from playmart.llm import decontamination, language, mixing, repeats, scoring, sharding, simhash, toxicity

SCHEMA = "doc_id bigint, text string, source string, size string, shard string, score string, code string"


def made_up_texts() -> list[str | None]:
    rng = random.Random(4)
    vocabulary = ["".join(rng.choices("abcdeéü", k=rng.randint(1, 6))) for _ in range(300)]
    texts = [" ".join(rng.choices(vocabulary, k=rng.choice((3, 40, 200)))) for _ in range(60)]
    passage = " ".join(rng.choices(vocabulary, k=60))
    texts += [f"{t[:150]} {passage} {t[150:]}" for t in texts[:12]]  # one passage in many texts
    texts += [t.replace(" a", " b", 1).upper() for t in texts[20:30]]  # near copies
    texts += texts[5:9] + ["x " * 30_000, "z" * 900, "", None, None, " \t\n", "one"]
    return texts


@pytest.fixture(scope="module")
def texts():
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    source = ["a", "b", None, "c", "a", "a"]
    rows = [(i, t, source[i % 6], "s", "h", "c", "d") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def ascii_lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))


def test_mix_meets_every_target(docs, texts):
    mixed = mixing.mix_sources(docs, mixing.word_count(F.col("text")), ["doc_id"]).collect()
    assert sorted(r.doc_id for r in mixed) == list(range(len(texts)))
    assert {r.doc_id: r["size"] for r in mixed} == {i: len(words(t)) for i, t in enumerate(texts)}
    total = sum(r["size"] for r in mixed)
    by_source = collections.defaultdict(list)
    for r in mixed:
        by_source[r.source].append(r)
        assert 0 <= r.taken <= 3 * r["size"]
    targets = {s: rows[0].target for s, rows in by_source.items()}
    for source, rows in by_source.items():
        assert sum(r.taken for r in rows) == round(targets[source])
        assert targets[source] <= 3 * sum(r["size"] for r in rows) + 1e-6
    assert sum(targets.values()) == pytest.approx(total)
    repeats_of = collections.Counter(r.doc_id for r in mixing.mixed_rows(
        mixing.mix_sources(docs, mixing.word_count(F.col("text")), ["doc_id"]), ["doc_id"]).collect())
    assert all(abs(repeats_of[r.doc_id] - r.taken / r["size"]) <= 0.5 for r in mixed if r["size"])


def test_excess_over_a_limit_is_shared_by_weight(spark):
    sources = spark.createDataFrame([("a", 10), ("b", 500), ("c", 490)], "source string, source_size bigint")
    got = {r.source: r.target for r in mixing.source_targets(sources, (5, 2, 1), 1.0, 3).collect()}
    # a stops at 30; b and c share the other 970 as 2 to 1.
    assert got == pytest.approx({"a": 30, "b": 970 * 2 / 3, "c": 970 / 3})


@pytest.mark.parametrize("n", [1, 2, 5, 97, 1000])
def test_permutation_is_one_to_one(spark, n):
    places = spark.range(n).select(sharding.permuted(F.col("id"), n, 7)).collect()
    assert sorted(r[0] for r in places) == list(range(n))


def test_shards_are_even_and_do_not_depend_on_partitions(docs):
    placed = sharding.assign_shards(docs, ["doc_id", "text"], shards=7)
    rows = placed.collect()
    slots = collections.defaultdict(list)
    for r in rows:
        slots[r["shard"]].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    again = sharding.assign_shards(docs.repartition(2), ["doc_id", "text"], shards=7).collect()
    assert {(r.doc_id, r["shard"], r.slot) for r in rows} == {(r.doc_id, r["shard"], r.slot) for r in again}


@pytest.mark.parametrize("pass_bytes", [1 << 20, 200])
def test_benchmark_words_match_a_plain_search(spark, docs, texts, pass_bytes):
    items = [("i1", texts[2]), ("i2", texts[70][100:400]), ("i2", texts[70][100:400]), ("i3", "one"), (None, None)]
    benchmark = spark.createDataFrame(items, "item_id string, text string")

    def split(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))

    windows = collections.defaultdict(set)
    for item, text in items:
        w = split(text)
        for start in range(len(w) - min(10, len(w)) + 1 if w else 0):
            windows[tuple(w[start : start + min(10, len(w))])].add(item)
    found = decontamination.find_benchmark_words(docs, benchmark, ["doc_id"], pass_bytes)
    for r in found.collect():
        w, hit, names = split(texts[r.doc_id]), set(), set()
        for size in {len(k) for k in windows}:
            for start in range(len(w) - size + 1):
                if tuple(w[start : start + size]) in windows:
                    hit.update(range(start, start + size))
                    names |= windows[tuple(w[start : start + size])]
        assert (r.n_words, r.n_hit, r["items"]) == (len(w), len(hit), sorted(names))


def test_near_copies_match_all_pairs(docs, texts):
    codes = []
    for text in texts:
        w = words(text)
        shingles = [" ".join(w[i : i + 4]) for i in range(max(1, len(w) - 3))] if w else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        codes.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    group = list(range(len(codes)))
    for _ in codes:
        new = [min(group[j] for j, d in enumerate(codes) if (c ^ d).bit_count() <= 4) for c in codes]
        if new == group:
            break
        group = new
    got = simhash.near_duplicates(simhash.with_fingerprint(docs, keep=["doc_id"])).collect()
    assert {r.doc_id: (r["code"] % (1 << 64), r.component_id) for r in got} == dict(enumerate(zip(codes, group, strict=True)))
    kept = simhash.without_near_duplicates(docs.withColumnRenamed("code", "other"))
    assert {r.doc_id for r in kept.collect()} == set(group)


def test_small_subtrees_find_the_same_links(spark):
    rng = random.Random(8)
    centres = [rng.getrandbits(64) for _ in range(40)]
    codes = {c ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 5))) for c in centres for _ in range(12)}
    signed = [(c - (1 << 64) if c >> 63 else c,) for c in codes]
    frame = spark.createDataFrame(signed, "code bigint")
    one, many = (
        {tuple(r) for r in simhash.connected_components(simhash.fingerprint_links(frame, 4, size)).collect()}
        for size in (1 << 14, 16)
    )
    assert one == many and one


def test_repeats_match_a_plain_count(docs, texts):
    data = [(t or "").encode() for t in texts]
    seen = collections.Counter(d[i : i + 200] for d in data for i in range(len(d) - 199))
    for r in repeats.remove_repeats(docs, ["doc_id"], chunk_bytes=20_000).collect():
        text = data[r.doc_id]
        covered = bytearray(len(text))
        for i in range(len(text) - 199):
            if seen[text[i : i + 200]] > 1:
                covered[i : i + 200] = b"\1" * 200
        assert bytes(r.kept) == bytes(b for b, c in zip(text, covered, strict=True) if not c)
        assert r.n_bytes == len(text) and sum(s.past - s.first for s in r.removed) == sum(covered)


def test_language_model_counts_and_probabilities(docs, texts):
    learn = F.col("doc_id") % 4 != 1
    scored = {r.doc_id: r for r in scoring.score_texts(docs, learn, ["doc_id"], chunk_bytes=20_000).collect()}
    count = collections.Counter(w for i, t in enumerate(texts) if i % 4 != 1 for w in [*words(t), None])
    total = sum(count.values())
    for i, text in enumerate(texts):
        tokens = [*words(text), None]
        base = sum(math.log10((count[w] + 0.5) / (total + 0.5 * (len(count) + 1))) for w in tokens)
        r = scored[i]
        assert r.base_score == pytest.approx(base)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens), sum(count[w] > 0 for w in tokens), total)
        assert r["score"] < 0


def test_weights_add_up_to_one():
    weights = scoring.learn_weights([{"bucket": 3, "n": 10, "pair": -1.0, "word": -9.0}], 50)
    assert weights.sum(axis=1) == pytest.approx(1) and weights[3, 0] > 0.9


def test_toxic_words_are_learned(spark):
    rng = random.Random(2)
    plain = ["table", "river", "stone", "cloud", "paper", "green", "window"]
    rows = [(i, " ".join(rng.choices(plain, k=30) + ["vilewordish"] * (i % 5 == 0)), int(i % 5 == 0)) for i in range(400)]
    frame = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    model = toxicity.train(frame.select("doc_id", "text"), frame.where("doc_id < 300").select("doc_id", "toxic"))
    wrong = toxicity.with_score(frame, model).where("(score >= 0.5) <> (toxic = 1)")
    assert wrong.count() == 0
    assert 0 <= model.score(b"") < 0.5


def test_long_accented_words_are_told_from_their_parts(spark):
    # Made-up words: all texts have the parts, only toxic ones the whole word.
    rng = random.Random(3)
    plain = ["table", "rivière", "pierre", "nuage", "papier", "vert"]
    rows = []
    for i in range(400):
        chosen = [*rng.choices(plain, k=20), "réêuxe", "éêuxel"] + ["réêuxel"] * (i % 5 == 0)
        rows.append((i, " ".join(rng.sample(chosen, len(chosen))), int(i % 5 == 0)))
    frame = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    model = toxicity.train(frame.select("doc_id", "text"), frame.where("doc_id < 300").select("doc_id", "toxic"))
    assert toxicity.with_score(frame, model).where("(score >= 0.5) <> (toxic = 1)").count() == 0
    assert model.score("RÉÊUXEL".encode()) == model.score("réêuxel".encode())


def test_page_language_uses_other_evidence_without_text(spark):
    rows = [("uno dos tres cuatro cinco", "es"), ("one two three four five", "en"), (None, "en"), ("x", None)]
    languages, slots = language.train(spark.createDataFrame(rows, "text string, lang string"))
    pages = [(i, f"http://a.example.org/{i}", '<html lang="es"><p>uno dos tres cuatro</p>') for i in range(9)]
    pages += [(9, "http://a.example.org/9", '<html lang="es">'), (10, None, None), (11, "b", "<p>three four five</p>")]
    frame = spark.createDataFrame(pages, "page_id bigint, url string, html string")
    got = {r.page_id: r.lang for r in language.identify(frame, languages, slots).collect()}
    assert [got[i] for i in (0, 8, 9, 11)] == ["es", "es", "es", "en"] and len(got) == 12


def test_empty_tables_stay_empty(spark, docs):
    none = docs.where("false")
    size = mixing.word_count(F.col("text"))
    benchmark = spark.createDataFrame([], "item_id string, text string")
    labels = spark.createDataFrame([], "doc_id bigint, toxic int")
    pages = spark.createDataFrame([], "page_id bigint, url string, html string")
    languages, slots = language.train(none.withColumn("lang", F.lit("en")))
    for result in (
        mixing.mix_sources(none, size, ["doc_id"]),
        sharding.assign_shards(none, ["doc_id"]),
        decontamination.find_benchmark_words(none, benchmark),
        simhash.without_near_duplicates(none),
        repeats.remove_repeats(none, ["doc_id"]),
        scoring.score_texts(none, F.lit(True), ["doc_id"]),
        toxicity.with_score(none, toxicity.train(none, labels)),
        language.identify(pages, languages, slots),
    ):
        assert result.count() == 0


@pytest.mark.parametrize("kind", ["bigint", "string"])
def test_different_texts_with_one_id_stay(spark, kind):
    first, second = ("".join(f"{w}{i} " for i in range(80)) for w in ("a", "b"))
    rows = [(1, first), (2, first), (2, second), (2, second), (3, second), (None, None), (None, "other words")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").selectExpr(f"cast(doc_id as {kind}) doc_id", "text")
    kept = simhash.without_near_duplicates(docs).collect()
    assert sorted((str(r.doc_id), r.text or "") for r in kept) == [("1", first), ("2", second), ("None", ""), ("None", "other words")]
