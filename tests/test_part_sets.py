"""Frequent part sets against all subsets of built constructs."""

import json
import math
from collections import Counter
from itertools import combinations

import pytest

from lablens.plans.molecules import frequent_part_sets

DNA = "id string, part_subsequences string"
PART = "id string, descriptive_name string"


def test_matches_all_subsets(spark):
    lists = [["a", "b"]] * 40 + [["b", "c", "a", "a"]] * 10 + [["c"]] * 9 + [["d", "a"]] + [["e", "c"]] * 12 + [[]] * 5
    rows = [(f"D{i}", json.dumps(x)) for i, x in enumerate(lists)] + [("N", None), ("B", '["a", "b"')]
    dna = spark.createDataFrame(rows, DNA)
    parts = spark.createDataFrame([("a", "Fc"), ("b", "Hinge"), ("c", None)], PART)
    held = [sorted(set(x)) for x in lists if x]
    n = Counter(s for x in held for k in range(1, len(x) + 1) for s in combinations(x, k))
    want = {s: c for s, c in n.items() if c >= 0.1 * len(held)}
    got = {tuple(r.parts): r for r in frequent_part_sets(dna, parts, min_share=0.1).collect()}
    assert {s: r.constructs for s, r in got.items()} == want
    for s, r in got.items():
        share = want[s] / len(held)
        assert r.share == pytest.approx(share) and r.lift == pytest.approx(share / math.prod(n[(p,)] / len(held) for p in s))
        assert r.names == [{"a": "Fc", "b": "Hinge"}.get(p) for p in s]


def test_no_constructs(spark):
    assert frequent_part_sets(spark.createDataFrame([], DNA), spark.createDataFrame([], PART)).count() == 0
