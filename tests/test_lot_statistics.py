"""Lot trees, the summary cube and ranks against plain computations."""

import random

from lablens import reports
from lablens.operators.graph import subtree_totals
from lablens.plans.lots import mean_ranks
from lablens.plans.lots_sql import QC_SUMMARY_CUBE_SQL
from lablens.testing import duckdb_views


def test_subtree_totals(spark):
    """Random trees, one long chain, one hot parent, and cycles with trees below them."""
    draw = random.Random(4)
    parent = {i: draw.choice([None, 0, 0, draw.randrange(i)]) if i else None for i in range(200)}
    parent |= {i: i - 1 for i in range(300, 340)} | {300: None}
    parent |= {400: 401, 401: 402, 402: 400, 403: 402, 404: 403, 405: 403, 500: 500} | {i: i - 1 for i in range(501, 520)}
    want = {i: [0, 0] for i in parent}
    loops = {400, 401, 402, 500}
    for i in parent:
        at, height, seen = i, 0, set()
        while at is not None and at not in loops and at not in seen:
            seen.add(at)
            want[at] = [want[at][0] + i, max(want[at][1], height)]
            at, height = parent[at], height + 1
    rows = [(str(i), None if p is None else str(p), i) for i, p in parent.items()]
    got = {int(r.id): [r.n, r.height] for r in subtree_totals(spark.createDataFrame(rows, "id string, parent string, n long"), ["n"]).collect()}
    assert got == {i: w for i, w in want.items() if i not in loops}


def test_mean_ranks(spark):
    counts = {1.0: 3, 2.0: 1, 5.0: 10, 7.5: 2}
    rows = [("k", v, n) for v, n in counts.items()] + [("other", 1.0, 1)]
    got = {(r.key, r.v): r.rank for r in mean_ranks(spark.createDataFrame(rows, "key string, v double, n long"), ["key"], "v").collect()}
    assert got == {("k", 1.0): 2.0, ("k", 2.0): 4.0, ("k", 5.0): 9.5, ("k", 7.5): 15.5, ("other", 1.0): 1.0}


def test_summary_cube(spark, sf0001, odd_dir):
    for folder in (sf0001, odd_dir):
        want = {r[:4]: r[4:] for r in duckdb_views(folder).execute(QC_SUMMARY_CUBE_SQL).fetchall()}
        rows = reports.qc_summary_cube(spark, folder).collect()
        assert len(rows) == len(want)
        for r in rows:
            lots, *values = want[tuple(r[:4])]
            assert r.lots == lots
            for median, known in zip((r.median_sec_purity, r.median_yield_mg), values):
                assert (median is None) == (not known)
                if known:
                    assert max(sum(v < median for v in known), sum(v > median for v in known)) <= 0.51 * len(known)
