"""Iterative graph operators: roots of parent chains and connected components.

Both are written as rounds of joins and grouped minimums over DataFrames.
Each round's state is written to the shared checkpoint folder, so the
plan does not grow with the number of rounds and a lost executor only costs
the current round. The number of rounds is logarithmic in the chain length
(pointer jumping) or close to it (label propagation with shortcutting); the
data never passes through the driver, which only reads one count per round.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lablens.session import cut_lineage, reuse


def chain_roots(links: DataFrame) -> DataFrame:
    """Follow parent links to the end of each chain by pointer jumping.

    ``links`` holds one row per node: ``id`` and ``parent``, where ``parent``
    is NULL for a node that ends a chain and otherwise names another node
    of ``links``. Returns ``id``, ``root`` (the node that ends the chain)
    and ``hops`` (parent steps from ``id`` to ``root``). Nodes whose chain
    runs into a cycle get NULL ``root`` and ``hops``.

    Each round replaces a node's pointer by its pointer's pointer, so a
    chain of length d is resolved in about log2(d) rounds. A node that has
    counted more hops than there are linked nodes cannot reach an end: it
    is on a cycle or leads into one.
    """
    state = cut_lineage(links.select(
        "id",
        F.coalesce("parent", "id").alias("ptr"),
        F.when(F.col("parent").isNull(), 0).otherwise(1).cast("long").alias("hops"),
        F.col("parent").isNull().alias("final"),
        F.lit(False).alias("cycle"),
    ))
    # A node is stored again only while it is still being followed.
    finished, active = state.where("final"), state.where("not final")
    bound = left = active.count()
    while left:
        target = finished.unionByName(active).select(
            F.col("id").alias("_tid"), F.col("ptr").alias("_tptr"),
            F.col("hops").alias("_thops"), F.col("final").alias("_tfinal"),
            F.col("cycle").alias("_tcycle"),
        )
        hops = F.col("hops") + F.col("_thops")
        runaway = hops > F.lit(bound)
        stepped = cut_lineage(active.join(target, F.col("ptr") == F.col("_tid")).select(
            "id",
            F.col("_tptr").alias("ptr"),
            hops.alias("hops"),
            (F.col("_tfinal") | runaway).alias("final"),
            (F.col("_tcycle") | (runaway & ~F.col("_tfinal"))).alias("cycle"),
        ))
        finished, active = finished.unionByName(stepped.where("final")), stepped.where("not final")
        left = active.count()
    return finished.select(
        "id",
        F.when(~F.col("cycle"), F.col("ptr")).alias("root"),
        F.when(~F.col("cycle"), F.col("hops")).cast("int").alias("hops"),
    )


def connected_components(nodes: DataFrame, memberships: DataFrame) -> DataFrame:
    """Label every node with the smallest node id of its connected component.

    ``nodes`` has one row per node (column ``node``); ``memberships`` links
    nodes to shared keys (columns ``node``, ``key``): two nodes are
    connected when they share a key. The graph is kept in this bipartite
    form, so a key shared by a huge number of nodes costs one row per node,
    never one row per pair. Keys that only one row has link nothing and are
    left out first, and so are nodes without a shared key, so the rounds cost
    as much as there are links. Each round takes the smallest label per key (a
    partially aggregated group-by, so a hot key is reduced on every map
    task), gives each node the smallest label of its keys, then shortcuts
    every label to its own label's label. Stops when no label changes.
    Returns ``node`` and ``component``.
    """
    known = memberships.where(F.col("key").isNotNull()).select("node", "key")
    shared = reuse(known.groupBy("key").count().where("count > 1").select("key"), "shared-keys")
    # Dealt out by both columns, so that the rows of a hot key do not stay in one task.
    links = cut_lineage(known.join(shared, "key", "left_semi").select("node", "key").repartition("node", "key").distinct())
    labels = cut_lineage(nodes.join(reuse(links.select("node").distinct(), "linked-nodes"), "node", "left_semi").select(
        "node", F.col("node").alias("label")).distinct())
    while True:
        # Each side of a join on a possibly hot key is a stored table: a side that
        # is an aggregate on that key would keep one task for all its rows.
        key_min = reuse(links.join(labels, "node").groupBy("key").agg(F.min("label").alias("_kl")), "key-labels")
        offered = links.join(key_min, "key").groupBy("node").agg(F.min("_kl").alias("_nl"))
        lowered = reuse(labels.join(offered, "node", "left").select(
            "node", F.col("label").alias("_old"), F.least("label", F.coalesce("_nl", "label")).alias("label")),
            "lowered-labels")
        via = lowered.select(F.col("node").alias("_via"), F.col("label").alias("_vl"))
        label = F.least("label", F.coalesce("_vl", "label"))
        stepped = reuse(lowered.join(via, lowered["label"] == via["_via"], "left").select(
            "node", label.alias("label"), (label != F.col("_old")).alias("changed")), "node-labels")
        labels = stepped.select("node", "label")
        if stepped.where("changed").isEmpty():
            break
    return nodes.select("node").distinct().join(labels, "node", "left").select(
        "node", F.coalesce("label", "node").alias("component"))


def nodes_on_cycles(links: DataFrame) -> DataFrame:
    """The column ``id`` of nodes that are their own descendant.

    ``links`` (``id``, ``parent``) holds only nodes whose chain of parents never ends.
    The nodes that longer and longer steps lead to become fewer until only cycles are left.
    """
    state, before = cut_lineage(links.select("id", F.col("parent").alias("ptr"))), -1
    while (left := state.select("ptr").distinct().count()) != before:
        target = state.select(F.col("id").alias("ptr"), F.col("ptr").alias("_next"))
        before, state = left, cut_lineage(state.join(target, "ptr").select("id", F.col("_next").alias("ptr")))
    return state.select(F.col("ptr").alias("id")).distinct()


def subtree_totals(nodes: DataFrame, sums: Sequence[str]) -> DataFrame:
    """Add up values over every node and all its descendants.

    ``nodes`` has one row per node: ``id``, ``parent`` (NULL or another node's id) and the
    columns ``sums``. Returns ``id``, the sums and ``height``, the links to the
    farthest descendant. Nodes on a cycle are left out.

    Each round looks twice as far up as the one before: a node adds what the nodes that far
    below it have gathered, so a tree of height h takes about log2(h) rounds.
    """
    state = cut_lineage(nodes.select("id", F.col("parent").alias("ptr"), *sums, F.lit(0).alias("height")))
    reach, active = 1, state.where("ptr is not null").count()
    while active:
        below = reuse(state.where("ptr is not null").groupBy(F.col("ptr").alias("id")).agg(
            *(F.sum(c).alias(f"_{c}") for c in sums), (F.max("height") + reach).alias("_height")), "gathered-below")
        target = state.select(F.col("id").alias("ptr"), F.col("ptr").alias("_next"))
        added = (F.when(F.col(f"_{c}").isNull(), F.col(c)).otherwise(F.coalesce(c, F.lit(0)) + F.col(f"_{c}")).alias(c) for c in sums)
        state = cut_lineage(state.join(below, "id", "left").join(target, "ptr", "left").select(
            "id", F.col("_next").alias("ptr"), *added, F.greatest("height", "_height").alias("height")))
        reach, before, active = 2 * reach, active, state.where("ptr is not null").count()
        if active == before:
            # No chain ended, so all that are left run into cycles: cut those out and start again.
            endless = state.where("ptr is not null").select("id")
            loops = reuse(nodes_on_cycles(nodes.select("id", "parent").join(endless, "id", "left_semi")), "cycles")
            parents = loops.select(F.col("id").alias("parent"), F.lit(True).alias("_loop"))
            return subtree_totals(nodes.join(loops, "id", "left_anti").join(parents, "parent", "left").withColumn(
                "parent", F.when(F.col("_loop").isNull(), F.col("parent"))), sums)
    return state.select("id", *sums, "height")
