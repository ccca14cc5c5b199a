"""What HPLC injections tell against others: drift of the instrument, new peaks in storage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lablens.functions.expressions import finite
from lablens.operators.nearest import last_before, reduce_within
from lablens.plans.qc import HPLC_ASSAYS
from lablens.plans.trends import injections
from lablens.session import reuse

#: The sample injected with every sequence.
REFERENCE_STANDARD = "FP000000000001"
#: Retention times of one substance differ by at most so many minutes.
RETENTION_TOLERANCE = 0.2


def main_purities(hplc_peak: DataFrame) -> DataFrame:
    """(sample, assay_type, injected_at, purity): each injection's greatest percent area.

    An injection is a run of rows of one sample and assay that follow each
    other within a second, whichever experiment they name.
    """
    rows = hplc_peak.withColumns({"percent_area": finite("percent_area"), "entry_id": F.lit(None).cast("string")})
    runs = injections(rows.where(F.col("percent_area").isNotNull()), gap="INTERVAL 1 SECOND")
    return runs.groupBy("sample", "assay_type", "injected_at").agg(F.max("percent_area").alias("purity"))


def purity_vs_reference(hplc_peak: DataFrame, reference: str = REFERENCE_STANDARD) -> DataFrame:
    """Every injection beside the last one of the reference sample before it.

    When the instrument drifts, both purities move together, so their
    difference tells a change in the lot from one in the instrument.
    """
    runs = reuse(main_purities(hplc_peak), "main-purities")
    standard = runs.where(F.col("sample") == reference).select("assay_type", "injected_at", "purity")
    found = last_before(runs.where(F.col("sample") != reference), standard, ["assay_type"], "injected_at")
    return found.select(
        "sample", "assay_type", "injected_at", "purity", F.col("before.injected_at").alias("reference_at"),
        F.col("before.purity").alias("reference_purity"), (F.col("purity") - F.col("before.purity")).alias("purity_difference"))


def new_peaks(hplc_peak: DataFrame, tolerance: float = RETENTION_TOLERANCE) -> DataFrame:
    """Peaks that a sample didn't show on any earlier measuring date, and whether they came back later.

    Peaks match within ``tolerance`` minutes of retention time, differences
    rounded to six decimals. Each retention time needs only the first and
    the last date of all matching ones, so peaks are never paired.
    """
    times = hplc_peak.where(F.col("assay_type").isin(list(HPLC_ASSAYS)) & finite("retention_time").isNotNull())
    peaks = reuse(times.groupBy("sample", "assay_type", F.to_date("acquired_at").alias("measured_on"), "retention_time").agg(
        F.max(finite("percent_area")).alias("percent_area")), "dated-peaks")
    keys = ["sample", "assay_type"]
    dates = peaks.groupBy(*keys, "retention_time").agg(F.min("measured_on").alias("first_on"), F.max("measured_on").alias("last_on"))
    matched = reduce_within(dates, keys, "retention_time", tolerance + 0.5e-6, match_first="min(first_on)", match_last="max(last_on)")
    started = peaks.groupBy(*keys).agg(F.min("measured_on").alias("started_on"))
    known = reuse(matched.join(started, keys).select(*keys, "retention_time", "match_first", "match_last", "started_on"), "matched-times")
    return peaks.join(known, [*keys, "retention_time"]).where(
        (F.col("started_on") < F.col("measured_on")) & (F.col("match_first") == F.col("measured_on"))).select(
        *keys, "measured_on", "retention_time", "percent_area", (F.col("match_last") > F.col("measured_on")).alias("seen_again"))
