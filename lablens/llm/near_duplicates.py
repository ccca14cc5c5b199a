"""Near-duplicate documents by SimHash fingerprints and vantage-point trees.

A document's fingerprint has 64 bits; two documents are linked when their
fingerprints differ in at most ``max_distance`` bits, and groups are the
connected components of those links. Pairs are searched over distinct
fingerprints only, so copies cost nothing.

Search: fingerprints are compared on each half of their bits. Of two that
differ in at most r bits, one half differs in at most r // 2, so a tree over
each half with that smaller radius misses no pair. A tree node holds a vantage
point and a distance; rows nearer than the distance go to the inner side. A
row whose distance is within the radius of the boundary is copied across it,
everything else is pruned by the triangle inequality. The upper levels deal
fingerprints to shards, the lower levels run inside a shard's task.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from lablens.llm.texts import map_texts
from lablens.operators.graph import connected_components
from lablens.session import reuse

#: Fingerprints that a shard should hold; the tree grows with the table until shards are this small.
SHARD_ROWS = 30_000
#: Fingerprints drawn for choosing vantage points: one in SAMPLE_OF, but within these bounds.
#: The upper one holds 32 MB and serves some 10 billion fingerprints.
SAMPLE_ROWS = (20_000, 1 << 22)
SAMPLE_OF = 2500
#: Inside a shard, sets of this size are compared row by row.
LEAF_ROWS = 64
HALVES = (0xFFFFFFFF00000000, 0x00000000FFFFFFFF)
SEED = 42


def simhash(text: bytes, words: int) -> int:
    """Majority vote of the hash bits of a text's word shingles, repeats included; 0 without words."""
    found = text.lower().split()
    if not found:
        return 0
    runs = zip(*(found[i:] for i in range(min(words, len(found)))))
    votes, total = np.zeros(64, np.int64), 0
    hashes = np.frombuffer(b"".join(map(xxh64_digest, map(b" ".join, runs), repeat(SEED))), np.uint8).reshape(-1, 8)
    for part in range(0, len(hashes), 1 << 16):
        votes += np.unpackbits(hashes[part:part + (1 << 16)], axis=1).sum(axis=0, dtype=np.uint32)
        total += len(hashes[part:part + (1 << 16)])
    return int.from_bytes(np.packbits(votes * 2 > total).tobytes(), "big", signed=True)


def with_fingerprint(docs: DataFrame, text_col: str, words: int, keep: list[str]) -> DataFrame:
    """The columns ``keep`` of each row and its ``fingerprint`` as a signed long."""
    return map_texts(docs, text_col, "fingerprint long",
                     lambda texts: [pa.array([simhash(t, words) for t in texts], pa.int64())], keep)


def _distance(prints: np.ndarray, vantage: int, mask: int) -> np.ndarray:
    return np.bitwise_count((prints ^ np.uint64(vantage)) & np.uint64(mask))


def _sides(distance: np.ndarray, own: np.ndarray, bound: int, radius: int) -> tuple[tuple, tuple]:
    """Rows and their new ``own`` flags for the inner and the outer side of a node.

    A row owned by the inner side is copied outwards if a partner within
    ``radius`` may lie there; copies follow every branch that may hold one.
    """
    inner = distance <= bound
    near_in, near_out = distance <= bound + radius, distance > bound - radius
    return ((inner & own) | (near_in & ~own), inner & own), ((~inner & own) | near_out, ~inner & own)


def _grow(sample: np.ndarray, mask: int, rows: float) -> tuple | None:
    """Upper levels of a tree as nested (vantage, bound, inner, outer); None is a shard."""
    if rows <= SHARD_ROWS or len(sample) < 4:
        return None
    vantage = int(sample[0])
    distance = _distance(sample, vantage, mask)
    bound = int(np.median(distance))
    inner = distance <= bound
    if inner.all() or not inner.any():
        return None
    share = rows / len(sample)
    return (vantage, bound, _grow(sample[inner][1:], mask, share * inner.sum()),
            _grow(sample[~inner], mask, share * (~inner).sum()))


def _deal(node: tuple | None, prints: np.ndarray, rows: np.ndarray, own: np.ndarray, mask: int, radius: int,
          shard: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The shards that rows belong to or must visit; a shard's number is its path in the tree."""
    if node is None:
        yield shard, rows, own
        return
    vantage, bound, *children = node
    distance = _distance(prints[rows], vantage, mask).astype(np.int64)
    for turn, (here, owned) in enumerate(_sides(distance, own, bound, radius)):
        if here.any():
            yield from _deal(children[turn], prints, rows[here], owned[here], mask, radius, 2 * shard + turn)


def _close_pairs(prints: np.ndarray, own: np.ndarray, mask: int, radius: int,
                 max_distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of a shard within ``max_distance``, one side always owned, leaf by leaf."""
    todo = [(np.arange(len(prints)), own)]
    while todo:
        rows, owned = todo.pop()
        home = rows[owned]
        if len(home) > LEAF_ROWS:
            for vantage in prints[home[:: max(1, len(home) // 5)]]:
                distance = _distance(prints[rows], vantage, mask).astype(np.int64)
                bound = int(np.median(distance[owned]))
                bound -= int(distance[owned].max() == bound)
                if distance[owned].min() <= bound:
                    todo += [(rows[here], mine[here]) for here, mine in _sides(distance, owned, bound, radius)]
                    break
            else:
                vantage = None
            if vantage is not None:
                continue
        block = max(1, (1 << 20) // max(1, len(home)))
        for at in range(0, len(rows) if len(home) else 0, block):
            some = rows[at:at + block]
            near = np.bitwise_count(prints[some][:, None] ^ prints[home][None, :]) <= max_distance
            i, j = np.nonzero(near)
            yield some[i], home[j]


def _merge(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the sets of a[i] and b[i]; parent[x] is x for the smallest member of a set."""
    while True:
        ra, rb = parent[a], parent[b]
        apart = ra != rb
        if not apart.any():
            return
        np.minimum.at(parent, np.maximum(ra, rb)[apart], np.minimum(ra, rb)[apart])
        while (parent[parent] != parent).any():
            parent[:] = parent[parent]


def linked_fingerprints(prints: DataFrame, rows: int, max_distance: int) -> DataFrame:
    """Groups of linked fingerprints found in each shard, as (node, key): fingerprints with one key are connected.

    A group of g fingerprints gives g rows, not g * g pairs.
    """
    trees: list[tuple[int, int, tuple | None]] = [(mask, max_distance // len(HALVES), None) for mask in HALVES]
    if rows > SHARD_ROWS:
        wanted = min(max(rows // SAMPLE_OF, SAMPLE_ROWS[0]), SAMPLE_ROWS[1])
        # Hashes are even, so one range of them is a sample of known size.
        low = F.lit(-(1 << 63) + min((1 << 64) - 1, (1 << 64) * wanted // rows))
        drawn = prints.where(F.xxhash64("fingerprint") < low).select("fingerprint").toArrow()
        sample = np.sort(drawn["fingerprint"].to_numpy().view(np.uint64))
        np.random.default_rng(SEED).shuffle(sample)
        trees = [(mask, radius, _grow(sample, mask, rows)) for mask, radius, _ in trees]

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy().view(np.uint64)
            for half, (mask, radius, tree) in enumerate(trees):
                everyone = np.arange(len(values))
                for shard, some, own in _deal(tree, values, everyone, np.ones(len(values), bool), mask, radius, 2 + half):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(some), 2 * shard + half)), pa.array(values[some].view(np.int64)), pa.array(own)],
                        names=["shard", "fingerprint", "own"])

    def link(table: pa.Table) -> pa.Table:
        shard = table.column("shard")[0].as_py()
        mask = HALVES[shard % 2]
        values = table.column("fingerprint").to_numpy().view(np.uint64)
        own = table.column("own").to_numpy()
        parent = np.arange(len(values))
        for a, b in _close_pairs(values, own, mask, max_distance // len(HALVES), max_distance):
            _merge(parent, a, b)
        linked = np.bincount(parent, minlength=len(parent))[parent] > 1
        return pa.table({"node": values[linked].view(np.int64),
                         "key": pa.array([f"{shard}:{root}" for root in parent[linked]], pa.string())})

    dealt = prints.select("fingerprint").mapInArrow(deal, "shard long, fingerprint long, own boolean")
    return dealt.groupBy("shard").applyInArrow(link, "node long, key string")


def near_duplicate_groups(fingerprints: DataFrame, max_distance: int = 3) -> DataFrame:
    """The group of every row of (id, fingerprint): adds ``component_id``, the smallest id of its group.

    Rows with equal fingerprints are always in one group. NULL ids are placed
    but never name a group that has another id.
    """
    fingerprints = reuse(fingerprints, "fingerprints")
    prints = reuse(fingerprints.groupBy("fingerprint").agg(F.min("id").alias("first")), "distinct-fingerprints")
    links = reuse(linked_fingerprints(prints, prints.count(), max_distance), "fingerprint-links")
    groups = connected_components(links.select("node").distinct(), links)
    members = prints.join(groups, prints["fingerprint"] == groups["node"], "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component"))
    names = members.groupBy("component").agg(F.min("first").alias("component_id"))
    named = reuse(members.join(names, "component").select("fingerprint", "component_id"), "fingerprint-groups")
    return fingerprints.join(named, "fingerprint")


def find_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 3,
                         max_distance: int = 3) -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``.

    ``component_id`` is the smallest id reachable over links, the document's
    own included. Texts are compared in lower case (A-Z). Texts without words,
    NULL ones included, have fingerprint zero and are linked like others;
    repeated rows stay; an empty table gives an empty result.
    """
    keyed = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    found = near_duplicate_groups(with_fingerprint(keyed, "text", words, ["id"]), max_distance)
    return found.select(F.col("id").alias("doc_id"),
                        F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def keep_one_per_group(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id", words: int = 3,
                       max_distance: int = 3) -> DataFrame:
    """The documents without near duplicates: of each group the row with the smallest id stays.

    Of rows that repeat that id, the first read stays. All columns are kept.
    """
    rows = reuse(docs.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("number")), "numbered-documents")
    doc = F.col("row")[id_col]
    named = F.struct(doc.isNull().alias("unnamed"), doc.alias("doc"), "number")
    ids = with_fingerprint(rows.select(named.alias("id"), F.col("row")[text_col].alias("text")), "text", words, ["id"])
    groups = near_duplicate_groups(ids, max_distance)
    dropped = reuse(groups.where(F.col("id") != F.col("component_id")).select(F.col("id.number").alias("number")),
                    "dropped-documents")
    return rows.join(dropped, "number", "left_anti").select("row.*")
