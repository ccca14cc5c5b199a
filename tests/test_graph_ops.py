"""Iterative graph and pair operators against brute force on small built rows."""

import itertools
import random

from lablens.operators import graph
from lablens.operators.graph import chain_roots, connected_components
from lablens.operators.pairs import one_off_pairs
from lablens.plans.graphs import lot_lineage_root
from lablens.session import cut_lineage


def _walk(parents, start):
    seen, cur, hops = {start}, start, 0
    while parents.get(cur) is not None:
        cur = parents[cur]
        if cur in seen:
            return None, None
        seen.add(cur)
        hops += 1
    return cur, hops


def test_chain_roots_cycles_self_loops_and_long_chains(spark):
    parents = {"a": None, "b": "a", "c": "b", "d": "c",  # plain chain
               "x": "y", "y": "z", "z": "x",            # three-cycle
               "w": "x",                                 # leads into the cycle
               "s": "s",                                 # self-loop
               "q": None}
    chain = [f"n{i:03d}" for i in range(70)]             # 69 hops deep
    parents[chain[0]] = None
    for i in range(1, len(chain)):
        parents[chain[i]] = chain[i - 1]
    df = spark.createDataFrame(list(parents.items()), "id string, parent string")
    got = {r.id: (r.root, r.hops) for r in chain_roots(df).collect()}
    want = {k: _walk(parents, k) for k in parents}
    assert got == want


def test_lot_lineage_root_marks_dangling_ends(spark):
    rows = [("L1", None), ("L2", "L1"), ("L3", "GONE"), ("L4", "L3"), ("L5", "L5")]
    df = spark.createDataFrame(rows, "id string, parent_product_id string")
    got = {r.id: (r.root_id, r.depth, r.dangling) for r in lot_lineage_root(df).collect()}
    assert got == {
        "L1": ("L1", 0, False), "L2": ("L1", 1, False),
        "L3": ("L3", 0, True), "L4": ("L3", 1, True),
        "L5": (None, None, False),
    }


def test_connected_components_matches_union_find(spark):
    rng = random.Random(7)
    nodes = [f"e{i:03d}" for i in range(120)]
    members = []
    for n in nodes:
        for _ in range(rng.randint(0, 2)):
            members.append((n, f"k{rng.randint(0, 90)}"))
    members += [(n, "hub") for n in nodes[:30]]  # one key shared by many nodes
    members.append((nodes[-1], None))
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    by_key = {}
    for n, k in members:
        if k is not None:
            by_key.setdefault(k, []).append(n)
    for group in by_key.values():
        for n in group[1:]:
            parent[find(n)] = find(group[0])
    comp = {}
    for n in nodes:
        comp.setdefault(find(n), []).append(n)
    want = {n: min(c) for c in comp.values() for n in c}
    node_df = spark.createDataFrame([(n,) for n in nodes], "node string")
    mem_df = spark.createDataFrame(members, "node string, key string")
    got = {r.node: r.component for r in connected_components(node_df, mem_df).collect()}
    assert got == want


def test_one_off_pairs_matches_brute_force(spark):
    rng = random.Random(3)
    seqs = ["CARW", "CARY", "CAKY", "CARW", "", None, "CA", "CB", "DARW", "CARWW"]
    seqs += ["".join(rng.choice("AC") for _ in range(4)) for _ in range(40)]
    rows = [(f"c{i:03d}", s) for i, s in enumerate(seqs)]
    want = set()
    for (i1, s1), (i2, s2) in itertools.combinations(rows, 2):
        if s1 is None or s2 is None or len(s1) != len(s2):
            continue
        d = sum(x != y for x, y in zip(s1, s2))
        if d <= 1:
            a, b = sorted([(i1, s1), (i2, s2)])
            want.add((a[0], b[0], a[1], b[1], d))
    df = spark.createDataFrame(rows, "id string, seq string")
    got = [tuple(r) for r in one_off_pairs(df, "id", "seq").collect()]
    assert len(got) == len(set(got))
    assert set(got) == want


def test_keys_of_one_node_take_no_part_in_the_rounds(spark, monkeypatch):
    """Only the two nodes that share a key are stored and followed, out of 300 with 5 keys each."""
    stored = []

    def spy(df):
        stored.append(cut_lineage(df))
        return stored[-1]

    monkeypatch.setattr(graph, "cut_lineage", spy)
    nodes = spark.createDataFrame([(n,) for n in [*range(300), None]], "node long")
    keys = [(n, f"{n}:{k}") for n in range(300) for k in range(5)] + [(7, "both"), (250, "both"), (9, None), (11, None), (900, "1:1")]
    got = {r.node: r.component for r in connected_components(nodes, spark.createDataFrame(keys, "node long, key string")).collect()}
    assert got == {n: n for n in range(300)} | {None: None, 250: 7}
    assert sum(df.count() for df in stored) <= 10
