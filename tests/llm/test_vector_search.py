"""Search over embedding vectors against brute force."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from lablens.llm import vector_search
from lablens.llm.hard_negatives import exact_products, mine_hard_negatives
from lablens.llm.vector_search import top_scores

SCHEMA = "vec_id long, embedding array<float>, label int, score double, part string"


@pytest.fixture(scope="module")
def rows():
    """Made-up vectors: ties, copies, a NULL vector, NULL and non-finite components, NULL ids and labels."""
    draw = random.Random(3)
    made = [[draw.gauss(0, 0.3) for _ in range(12)] for _ in range(400)]
    made += [made[0]] * 30 + [[0.0] * 12, [], [0.5], None, [0.1, None], [math.inf] * 12, [math.nan] + [0.0] * 11]
    out = [(i, v, draw.choice([1, 2, 2, 2, None]), 1.0, "x") for i, v in enumerate(made)]
    return [*out, (None, made[1], 1, None, None), (10000, made[0], 2, None, None)]


def whole(vector, scale, width=12):
    if vector is None or any(x is None or not math.isfinite(x) for x in vector):
        return None
    return [math.floor(scale * float(np.float32(x))) for x in vector] + [0] * (width - len(vector))


def test_exact_products():
    draw = np.random.default_rng(1)
    for width, size in ((1, 5), (64, 300), (200, 20000)):
        a, b = (draw.integers(-size, size, (7, width)).astype(np.int32) for _ in range(2))
        assert (exact_products(a, b) == a.astype(np.int64) @ b.T.astype(np.int64)).all()


def test_hard_negatives(spark, rows):
    known = [(r[0], whole(r[1], 256), r[2]) for r in rows if r[0] is not None and r[2] is not None]
    known = [r for r in known if r[1] is not None]
    want = Counter()
    for anchor, vector, label in known:
        if anchor % 20:
            continue
        scored = sorted((-int(np.dot(vector, v)), i, other) for i, v, other in known if i != anchor)
        for minus, positive, _ in [s for s in scored if s[2] == label][:5]:
            hard = [s for s in scored if s[2] != label and 80 * -minus <= 100 * -s[0] <= 100 * -minus][:5]
            want.update((anchor, positive, rank, i, -minus, -s) for rank, (s, i, _) in enumerate(hard, 1))
    table = spark.createDataFrame(rows, SCHEMA)
    assert Counter(map(tuple, mine_hard_negatives(table, F.col("vec_id") % 20 == 0).collect())) == want
    assert mine_hard_negatives(table.limit(0), F.col("vec_id") % 20 == 0).collect() == []


def test_top_scores(spark, rows):
    known = [(r[0], whole(r[1], 64)) for r in rows if r[0] is not None and whole(r[1], 64) is not None]
    want = Counter()
    for query, vector in known:
        if query % 10 == 0:
            scored = sorted((-int(np.dot(vector, v)), i) for i, v in known if i != query)[:20]
            want.update((query, rank, i, -score) for rank, (score, i) in enumerate(scored, 1))
    table = spark.createDataFrame(rows, SCHEMA)
    assert Counter(map(tuple, top_scores(table, F.col("vec_id") % 10 == 0).collect())) == want
    few = table.where("vec_id < 12")
    assert few.count() == 12 and top_scores(few, F.col("vec_id") == 0).count() == 11
    assert top_scores(table.limit(0), F.col("vec_id") % 10 == 0).collect() == []


def test_rings_are_left_out_only_beyond_the_bound(spark, monkeypatch):
    """Clustered vectors in many parts and batches: whole parts are skipped and nothing is missed."""
    monkeypatch.setattr(vector_search, "PART_ROWS", (50, 50))
    monkeypatch.setattr(vector_search, "BATCH_QUERIES", 30)
    draw = np.random.default_rng(4)
    vectors = (np.repeat(draw.normal(size=(20, 16)), 60, axis=0) + draw.normal(size=(1200, 16)) * 0.05).round(3)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    ints = np.floor(64 * vectors).astype(np.int64)
    scores = ints[::10] @ ints.T
    want = set()
    for at, row in enumerate(scores):
        order = sorted((-s, i) for i, s in enumerate(row.tolist()) if i != 10 * at)[:5]
        want |= {(10 * at, rank, i, -s) for rank, (s, i) in enumerate(order, 1)}
    assert set(map(tuple, top_scores(table, F.col("vec_id") % 10 == 0, 5).collect())) == want
