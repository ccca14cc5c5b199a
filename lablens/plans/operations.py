"""Lab operations reports over all curated lots.

* ``purification_step_gain``: how much SEC main-peak purity a purification
  step adds, comparing each curated lot with its curated parent lot.
* ``assay_turnaround``: how long a lot waits, from registration to its first
  result, in each assay panel.

Both reduce the result tables per sample with partial aggregation first
(a handful of rows per lot remain whatever the number of replicates or
peaks) and only then join them to the lots by id; the per-panel summary
uses mergeable quantile sketches, so no group is gathered into one task.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lablens.operators.joins import union_all
from lablens.operators.pick import group_max
from lablens.plans.qc import HPLC_ASSAYS, curated_lots

Tables = Mapping[str, DataFrame]


def sec_purity(hplc_peak: DataFrame) -> DataFrame:
    """SEC main-peak purity per sample: the largest SEC percent area."""
    sec = hplc_peak.where(F.col("assay_type") == F.lit("SEC"))
    return group_max(sec, ["sample"], "percent_area", "purity").where(F.col("purity").isNotNull())


def purification_step_gain(tables: Tables) -> DataFrame:
    """Each curated lot whose parent link names a curated lot, with both SEC purities.

    Only pairs where both lots have an SEC main peak are reported. ``gain``
    is the lot's purity minus its parent's, in percentage points.
    """
    lots = curated_lots(tables["final_product"])
    purity = sec_purity(tables["hplc_peak"])
    child = lots.where(F.col("parent_product_id").isNotNull()).select(
        F.col("id").alias("final_product_id"), "parent_product_id", "format")
    parents = lots.select(F.col("id").alias("parent_product_id"))
    own = purity.select(F.col("sample").alias("final_product_id"), "purity")
    par = purity.select(F.col("sample").alias("parent_product_id"), F.col("purity").alias("parent_purity"))
    pairs = (
        child.join(parents, "parent_product_id", "left_semi")
        .join(own, "final_product_id", "inner")
        .join(par, "parent_product_id", "inner")
    )
    return pairs.select(
        "final_product_id", "parent_product_id", "format", "purity", "parent_purity",
        (F.col("purity") - F.col("parent_purity")).alias("gain"),
    )


def first_result_times(tables: Tables) -> DataFrame:
    """(sample, panel, first_at): the earliest result time of each sample in each panel.

    HPLC panels count the four exact assay names; CE counts every gel.
    """
    hplc = tables["hplc_peak"].where(F.col("assay_type").isin(list(HPLC_ASSAYS)))

    def tag(df: DataFrame, sample: str, panel, at: str) -> DataFrame:
        panel = panel if isinstance(panel, F.Column) else F.lit(panel)
        return df.select(F.col(sample).alias("sample"), panel.alias("panel"), F.col(at).alias("result_at"))

    tagged = union_all([
        tag(tables["product_results"], "final_product_id", "results", "created_at"),
        tag(tables["stability"], "sample_id", "stability", "created_at"),
        tag(tables["polyreactivity"], "final_product_id", "polyreactivity", "created_at"),
        tag(tables["ce_peak"], "sample", "ce", "created_at"),
        tag(hplc, "sample", F.lower("assay_type"), "acquired_at"),
    ])
    return tagged.groupBy("sample", "panel").agg(F.min("result_at").alias("first_at"))


def assay_turnaround(tables: Tables, accuracy: int = 10000) -> DataFrame:
    """Per panel: days from a curated lot's registration to its first result.

    Lots without a registration time are left out. ``lots`` counts the lots
    with a result in the panel; ``mean_days`` is exact, ``median_days`` and
    ``p90_days`` are approximate percentiles (rank error about
    1/``accuracy``); ``before_registration`` counts lots whose first result
    predates their registration (a sign of a mislabelled sample or clock).
    """
    lots = curated_lots(tables["final_product"]).where(F.col("created_at").isNotNull()).select(
        F.col("id").alias("sample"), F.col("created_at").alias("registered_at"))
    first = first_result_times(tables).where(F.col("first_at").isNotNull())
    waits = first.join(lots, "sample", "inner").select(
        "panel",
        (F.timestamp_diff("MICROSECOND", F.col("registered_at"), F.col("first_at")) / F.lit(86400e6)).alias("days"))
    return waits.groupBy("panel").agg(
        F.count(F.lit(1)).alias("lots"),
        F.avg("days").alias("mean_days"),
        F.percentile_approx("days", 0.5, accuracy).alias("median_days"),
        F.percentile_approx("days", 0.9, accuracy).alias("p90_days"),
        F.sum((F.col("days") < 0).cast("long")).alias("before_registration"),
    )
