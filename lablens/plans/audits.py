"""Data-quality audits of the lab exports: orphan results and dangling links."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lablens.operators.joins import union_all
from lablens.sources.id_lists import parse_ids

Tables = Mapping[str, DataFrame]

# Result tables and the column naming the lot each row belongs to.
RESULT_LOT_COLUMNS = {
    "product_results": "final_product_id",
    "stability": "sample_id",
    "polyreactivity": "final_product_id",
    "ce_peak": "sample",
    "hplc_peak": "sample",
}

# Links between tables: (table, column, target table, column holds a JSON list).
LINKS = (
    ("final_product", "source_batch_id", "source_batch", False),
    ("final_product", "parent_product_id", "final_product", False),
    ("entity", "vh", "variable_chain", False),
    ("entity", "vl", "variable_chain", False),
    ("source_process", "expression_dnas", "expression_dna", True),
    ("source_process", "entity", "entity", True),
    ("expression_dna", "variable_chain_dna_subsequences", "variable_chain", True),
    ("expression_dna", "part_subsequences", "dna_part", True),
)


def _known(ids: DataFrame) -> DataFrame:
    return ids.select(F.col("id").alias("_ref"), F.lit(True).alias("_known")).distinct()


def _tally(refs: DataFrame, target_ids: DataFrame) -> DataFrame:
    """One row per referenced id with its number of references and whether it dangles.

    References are counted per id before the join (partial aggregation on
    the map side), so a result table's rows, hot sample included, shrink to
    one row per id before they meet the target ids.
    """
    per_ref = refs.groupBy("_ref").agg(F.count(F.lit(1)).alias("_n"))
    return per_ref.join(_known(target_ids), "_ref", "left").withColumn(
        "_dangling", F.col("_known").isNull())


def orphan_results(tables: Tables) -> DataFrame:
    """Per result table: all rows, rows naming no registered lot, and those lots."""
    lots = tables["final_product"].select("id")
    parts = []
    for name, col in RESULT_LOT_COLUMNS.items():
        refs = tables[name].select(F.col(col).alias("_ref"))
        tallied = _tally(refs, lots)
        parts.append(tallied.agg(
            F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("rows"),
            F.coalesce(F.sum(F.when(F.col("_dangling"), F.col("_n"))), F.lit(0)).cast("bigint").alias("orphan_rows"),
            F.count(F.when(F.col("_dangling") & F.col("_ref").isNotNull(), 1)).alias("orphan_lots"),
        ).select(F.lit(name).alias("table_name"), "rows", "orphan_rows", "orphan_lots"))
    return union_all(parts)


def dangling_links(tables: Tables) -> DataFrame:
    """Per link: references made and references naming no row of the target.

    Scalar links count non-NULL values; list links count the ids inside
    well-formed lists, repeats included.
    """
    parts = []
    for table, col, target, is_list in LINKS:
        src = tables[table]
        if is_list:
            refs = src.select(F.explode(parse_ids(F.col(col))).alias("_ref"))
        else:
            refs = src.select(F.col(col).alias("_ref"))
        refs = refs.where(F.col("_ref").isNotNull())
        tallied = _tally(refs, tables[target].select("id"))
        parts.append(tallied.agg(
            F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("references"),
            F.coalesce(F.sum(F.when(F.col("_dangling"), F.col("_n"))), F.lit(0)).cast("bigint").alias("dangling"),
        ).select(F.lit(f"{table}.{col}").alias("link"), "references", "dangling"))
    return union_all(parts)
