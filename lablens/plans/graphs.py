"""Reports that follow links across many rows: lot lineage and binder families.

Both run the iterative operators of ``lablens.operators.graph``, which
checkpoint each round to the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lablens.operators.graph import chain_roots, connected_components
from lablens.session import reuse


def lot_lineage_root(final_product: DataFrame) -> DataFrame:
    """Root ancestor of every registered lot and the number of parent hops.

    All lots count, archived or not. A parent link that is NULL or names no
    lot ends the chain; the lot where it ends is the root. ``dangling`` is
    true when the root's own link is non-NULL but names no lot. Lots whose
    chain runs into a cycle get NULL root and depth.
    """
    lots = final_product.select("id", "parent_product_id")
    known = final_product.select(F.col("id").alias("_pid"))
    resolved = lots.join(known, lots["parent_product_id"] == known["_pid"], "left").select(
        "id", F.col("_pid").alias("parent"),
        (F.col("parent_product_id").isNotNull() & F.col("_pid").isNull()).alias("_dangling"),
    )
    roots = chain_roots(resolved.select("id", "parent"))
    ends = resolved.select(F.col("id").alias("root"), "_dangling")
    return roots.join(ends, "root", "left").select(
        "id",
        F.col("root").alias("root_id"),
        F.col("hops").alias("depth"),
        F.coalesce(F.col("_dangling"), F.lit(False)).alias("dangling"),
    )


def binder_families(entity: DataFrame) -> DataFrame:
    """Families of entities linked by a shared heavy or light chain value.

    Two entities are linked when they carry the same non-NULL ``vh`` text or
    the same non-NULL ``vl`` text; families are the connected components,
    named by their smallest entity id. Archived entities count. The family
    sizes are a grouped count, stored and joined back, so a very large family is
    counted with partial aggregation and its rows are joined by many tasks.
    """
    nodes = entity.select(F.col("id").alias("node"))
    heavy = entity.select(F.col("id").alias("node"), F.concat(F.lit("H:"), F.col("vh")).alias("key"))
    light = entity.select(F.col("id").alias("node"), F.concat(F.lit("L:"), F.col("vl")).alias("key"))
    families = connected_components(nodes, heavy.unionByName(light))
    sizes = reuse(families.groupBy("component").agg(F.count(F.lit(1)).alias("family_size")), "family-sizes")
    return families.join(sizes, "component").select(
        F.col("node").alias("entity_id"), F.col("component").alias("family_id"), "family_size")
