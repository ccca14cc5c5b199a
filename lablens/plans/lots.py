"""Statistics over all lots: what purification keeps, summaries by project, measures that move together."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lablens.functions.expressions import finite
from lablens.operators.graph import subtree_totals
from lablens.operators.joins import union_all
from lablens.plans.developability import REPLICATE_TABLES, RESULT_TABLES, values_by_measure
from lablens.plans.qc import HPLC_ASSAYS, curated_lots
from lablens.session import reuse

Tables = Mapping[str, DataFrame]

#: Batch attributes that the summary combines.
SUMMARY_COLUMNS = ("project", "format", "expression_system")
#: Ranges that a measure's values are dealt to for ranking.
RANK_RANGES = 200


def purification_recovery(final_product: DataFrame, product_results: DataFrame) -> DataFrame:
    """For each lot with lots made from it: how many there are and how much of its protein the last ones hold."""
    mass = product_results.distinct().groupBy(F.col("final_product_id").alias("id")).agg(
        F.avg(finite("total_protein_quantity_mg")).alias("mg"))
    lots = final_product.select("id", F.col("parent_product_id").alias("parent"))
    known = lots.select(F.col("id").alias("parent"), F.lit(True).alias("_known"))
    lots = lots.join(known, "parent", "left").select("id", F.when(F.col("_known"), F.col("parent")).alias("parent"))
    parents = lots.select(F.col("parent").alias("id"), F.lit(True).alias("has_children")).where("id is not null").distinct()
    lots = reuse(lots.join(parents, "id", "left").join(mass, "id", "left").select(
        "id", "parent", "mg", F.col("has_children").isNull().alias("end")), "weighed-lots")
    end = F.col("end")
    totals = subtree_totals(lots.select(
        "id", "parent", F.lit(1).alias("lots"), end.cast("long").alias("end_lots"),
        (end & F.col("mg").isNotNull()).cast("long").alias("end_lots_weighed"), F.when(end, F.col("mg")).alias("end_mg")),
        ["lots", "end_lots", "end_lots_weighed", "end_mg"])
    share = F.when(F.col("mg") != 0, 100 * F.col("end_mg") / F.col("mg"))
    return totals.join(lots.where(~end).select("id", "mg"), "id").select(
        F.col("id").alias("final_product_id"), (F.col("lots") - 1).alias("descendants"), "end_lots",
        F.col("height").cast("int").alias("steps"), "end_lots_weighed", F.col("mg").alias("own_mg"), "end_mg",
        share.alias("recovery_pct"))


def qc_summary_cube(tables: Tables, accuracy: int = 10000) -> DataFrame:
    """Lots, median purity and median yield for every combination of project, format and expression system.

    ``grouped_by`` names the columns that a row is grouped by; the others are NULL
    and so is a missing value. Medians are approximate (rank error about 1/``accuracy``)
    so that any group can be summed up in parts.
    """
    def tidy(name: str) -> Column:
        text = F.regexp_replace(F.lower(name), r"^\s+|\s+$", "")
        return F.when(text != "", text).alias(name)

    batches = tables["source_batch"].select(F.col("id").alias("source_batch_id"), *map(tidy, SUMMARY_COLUMNS))
    sec = tables["hplc_peak"].where(F.col("assay_type") == "SEC")
    purity = sec.groupBy(F.col("sample").alias("id")).agg(F.max(finite("percent_area")).alias("purity"))
    mass = tables["product_results"].groupBy(F.col("final_product_id").alias("id")).agg(
        F.max(finite("total_protein_quantity_mg")).alias("mg"))
    lots = curated_lots(tables["final_product"]).select("id", "source_batch_id").join(batches, "source_batch_id")
    lots = lots.join(purity, "id", "left").join(mass, "id", "left")
    cube = lots.cube(*SUMMARY_COLUMNS).agg(
        F.concat_ws(",", *(F.when(F.grouping(c) == 0, F.lit(c)) for c in SUMMARY_COLUMNS)).alias("grouped_by"),
        F.count("*").alias("lots"), F.percentile_approx("purity", 0.5, accuracy).alias("median_sec_purity"),
        F.percentile_approx("mg", 0.5, accuracy).alias("median_yield_mg"))
    return cube.select("grouped_by", *SUMMARY_COLUMNS, "lots", "median_sec_purity", "median_yield_mg")


def mean_ranks(counts: DataFrame, keys: list[str], value: str) -> DataFrame:
    """The rank of each value within its keys, equal values sharing their mean rank.

    ``counts`` has one row per keys and value with its number of occurrences ``n``. Values are
    dealt to ranges of about equal size and ranked within them, so no key is sorted in one task.
    """
    shares = [i / RANK_RANGES for i in range(1, RANK_RANGES)]
    bounds = counts.groupBy(*keys).agg(F.percentile_approx(value, shares).alias("_bounds"))
    ranged = reuse(counts.join(bounds, keys).select(
        *keys, value, "n", F.size(F.filter("_bounds", lambda b: b < F.col(value))).alias("_range")), "ranged-values")
    in_order = Window.partitionBy(*keys).orderBy("_range")
    before = ranged.groupBy(*keys, "_range").agg(F.sum("n").alias("_in")).select(
        *keys, "_range", (F.sum("_in").over(in_order) - F.col("_in")).alias("_before"))
    within = F.sum("n").over(Window.partitionBy(*keys, "_range").orderBy(value))
    ranked = ranged.withColumn("_upto", within).join(before, [*keys, "_range"])
    return ranked.select(*keys, value, (F.col("_before") + F.col("_upto") - (F.col("n") - 1) / 2).alias("rank"))


def lot_values(tables: Tables) -> DataFrame:
    """(id, measure, value): one value per curated lot and measure, the mean of replicates or the main purity."""
    results = union_all([values_by_measure(tables[t], F.col(RESULT_TABLES[t]).alias("id")) for t in REPLICATE_TABLES])
    means = results.withColumn("value", finite("value")).groupBy("id", "measure").agg(F.round(F.avg("value"), 9).alias("value"))
    peaks = tables["hplc_peak"].where(F.col("assay_type").isin(list(HPLC_ASSAYS)))
    purities = peaks.groupBy(F.col("sample").alias("id"), F.concat(F.lower("assay_type"), F.lit("_purity")).alias("measure")).agg(
        F.max(finite("percent_area")).alias("value"))
    lots = curated_lots(tables["final_product"]).select("id")
    return means.unionByName(purities).where("value is not null").join(lots, "id", "left_semi")


def assay_correlations(tables: Tables) -> DataFrame:
    """Spearman's rank correlation of every two measures over the lots that have both."""
    names = sorted([*(f"{a.lower()}_purity" for a in HPLC_ASSAYS), *(
        c for t in REPLICATE_TABLES for c, kind in tables[t].dtypes if kind == "double")])
    lots = lot_values(tables).groupBy("id").agg(F.collect_list(F.struct("measure", "value")).alias("values"))
    keys = ["measure_a", "measure_b"]
    both = F.flatten(F.transform("values", lambda a: F.transform(
        F.filter("values", lambda b: b["measure"] > a["measure"]), lambda b: F.struct(
            a["measure"].alias("measure_a"), b["measure"].alias("measure_b"), a["value"].alias("value_a"), b["value"].alias("value_b")))))
    pairs = reuse(lots.select(F.inline(both)), "measured-pairs")
    ranks = {}
    for side in "ab":
        counts = reuse(pairs.groupBy(*keys, f"value_{side}").agg(F.count("*").alias("n")), "pair-values")
        ranks[side] = reuse(mean_ranks(counts, keys, f"value_{side}").withColumnRenamed("rank", f"rank_{side}"), "pair-ranks")
    ranked = pairs.join(ranks["a"], [*keys, "value_a"]).join(ranks["b"], [*keys, "value_b"])
    found = ranked.groupBy(*keys).agg(F.count("*").alias("lots"), F.corr("rank_a", "rank_b").alias("correlation"))
    listed = F.array(*(F.struct(F.lit(a).alias("measure_a"), F.lit(b).alias("measure_b")) for a, b in combinations(names, 2)))
    every = pairs.sparkSession.range(1).select(F.inline(listed))
    return every.join(found, keys, "left").select(
        *keys, F.coalesce("lots", F.lit(0)).alias("lots"), F.when(~F.isnan("correlation"), F.col("correlation")).alias("correlation"))
