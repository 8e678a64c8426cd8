"""Most similar sets against a comparison of all pairs, on made-up sets."""

from __future__ import annotations

import collections
import random

import pyarrow as pa
import pytest

from playmart.operators import similarity


@pytest.mark.parametrize(("block", "top", "min_shared"), [(1000, 10, 2), (3, 4, 1), (1, 100, 3)])
def test_similar_sets_match_a_comparison_of_all_pairs(spark, monkeypatch, block, top, min_shared):
    monkeypatch.setattr(similarity, "BLOCK_SETS", block)
    rng = random.Random(2)
    # One member is in every set, others in few.
    rows = [(f"s{rng.randrange(40)}", f"m{int(rng.paretovariate(0.7)) % 60}") for _ in range(700)]
    rows += [(f"s{i}", "everywhere") for i in range(40)] + [(None, "m1"), ("s1", None), (None, None)]
    sets = collections.defaultdict(set)
    for name, member in rows:
        if name and member:
            sets[name].add(member)
    expected = set()
    for a, x in sets.items():
        near = [(-len(x & y) / len(x | y), b, len(x & y)) for b, y in sets.items() if a != b and len(x & y) >= min_shared]
        expected |= {(a, i, b, -s, n) for i, (s, b, n) in enumerate(sorted(near)[:top], 1)}
    found = similarity.most_similar_sets(
        spark.createDataFrame(rows, "name string, member string"), "name", "member", top=top, min_shared=min_shared
    ).collect()
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)


def test_no_rows_give_no_pairs(spark):
    empty = spark.createDataFrame([], "name string, member string")
    assert similarity.most_similar_sets(empty, "name", "member").count() == 0


def test_two_blocks_of_sets_return_the_nearest_and_not_all_pairs():
    sets = pa.table({"item": [f"s{i:03}" for i in range(300)], "size": [40] * 300, "members": [list(range(40))] * 300})
    found = similarity._most_similar(sets, sets, top=3, min_shared=2)
    assert found.num_rows == 900 and set(found["other"].to_pylist()) == {"s000", "s001", "s002"}
    assert similarity._most_similar(sets, sets.slice(0, 0), top=3, min_shared=2).num_rows == 0
