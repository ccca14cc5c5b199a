"""Trends and summary statistics over the HPLC peak table.

The peak table is the largest export, and one reference-standard sample is
injected with every sequence, so a single sample can hold a large share of
all rows. Everything here is a grouped aggregation with map-side partial
aggregation (approximate quantiles and distinct counts use mergeable
sketches), so a hot sample never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lablens.plans.qc import HPLC_ASSAYS
from lablens.session import reuse

# Peak table rows a sample must reach, as a share of all rows, to be reported.
HEAVY_HITTER_SHARE = 0.01


def _month(ts: str) -> F.Column:
    return F.to_date(F.date_trunc("month", F.col(ts)))


def most_injected_sample(hplc_peak: DataFrame) -> DataFrame:
    """One-row table naming the sample with the most peak rows.

    Used when no sample is given: the reference standard is the sample
    injected with every sequence. Computed by aggregation, never collected.
    """
    counts = hplc_peak.groupBy("sample").agg(F.count(F.lit(1)).alias("_n"))
    return counts.agg(F.max(F.struct("_n", "sample")).alias("_t")).select(F.col("_t.sample").alias("sample"))


def _one_sample(hplc_peak: DataFrame, sample: str | None) -> DataFrame:
    if sample is not None:
        return hplc_peak.where(F.col("sample") == F.lit(sample))
    return hplc_peak.join(F.broadcast(most_injected_sample(hplc_peak)), "sample", "left_semi")


def sample_monthly_sec_trend(hplc_peak: DataFrame, sample: str | None = None) -> DataFrame:
    """Monthly SEC summary of one sample (by default the most injected one)."""
    sec = _one_sample(hplc_peak, sample).where(F.col("assay_type") == F.lit("SEC"))
    main = F.col("percent_area") >= F.lit(50.0)
    return sec.groupBy(_month("acquired_at").alias("month")).agg(
        F.max("percent_area").alias("max_percent_area"),
        F.avg(F.when(main, F.col("retention_time"))).alias("mean_retention_time"),
        F.count(F.lit(1)).alias("rows"),
    )


def control_limits(hplc_peak: DataFrame, sample: str | None = None, min_history: int = 3,
                   sigmas: float = 3.0) -> DataFrame:
    """Shewhart-style limits of a sample's monthly SEC main purity.

    Each month's value is compared with the mean and sample standard
    deviation of all earlier months (at least ``min_history`` of them). The
    window runs over one row per month, so its single partition is bounded
    by the length of the history, not by the data volume.
    """
    sec = _one_sample(hplc_peak, sample).where(
        (F.col("assay_type") == F.lit("SEC")) & F.col("percent_area").isNotNull())
    monthly = sec.groupBy(_month("acquired_at").alias("month")).agg(F.max("percent_area").alias("value"))
    earlier = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    stats = monthly.select(
        "month", "value",
        F.count("value").over(earlier).alias("_k"),
        F.avg("value").over(earlier).alias("_mean"),
        F.stddev_samp("value").over(earlier).alias("_sd"),
    )
    enough = F.col("_k") >= F.lit(min_history)
    mean = F.when(enough, F.col("_mean"))
    sd = F.when(enough, F.col("_sd"))
    # Rounding in the running mean must not flag a series that never changes.
    rounding = F.abs(mean) * F.lit(1e-9)
    outside = F.abs(F.col("value") - mean) > F.lit(sigmas) * sd + rounding
    return stats.select("month", "value", mean.alias("mean"), sd.alias("sd"),
                        F.coalesce(enough & outside, F.lit(False)).alias("out_of_control"))


def approx_purity_percentiles(hplc_peak: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of percent area per assay.

    ``percentile_approx`` keeps a mergeable quantile summary per group; with
    ``accuracy`` 10000 the rank error is at most 1/10000 of the row count.
    """
    rows = hplc_peak.where(F.col("assay_type").isin(list(HPLC_ASSAYS)) & F.col("percent_area").isNotNull())
    q = F.percentile_approx("percent_area", [0.5, 0.9], accuracy)
    return rows.groupBy("assay_type").agg(q.alias("_q"), F.count(F.lit(1)).alias("rows")).select(
        "assay_type", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), "rows")


def approx_distinct_samples(hplc_peak: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct samples per (month, assay as stored).

    Uses HyperLogLog sketches (Apache DataSketches): the sketch per group
    is built with partial aggregation and can be stored and merged across
    months or runs. Small groups stay in the sketch's exact list mode.
    """
    groups = hplc_peak.groupBy(_month("acquired_at").alias("month"), "assay_type")
    return groups.agg(F.hll_sketch_agg("sample", lg_config_k).alias("_sk")).select(
        "month", "assay_type", F.hll_sketch_estimate("_sk").alias("samples"))


def heavy_hitter_samples(hplc_peak: DataFrame, share: float = HEAVY_HITTER_SHARE) -> DataFrame:
    """Samples holding at least ``share`` of all peak rows, with their counts.

    Per-sample counts come from a partially aggregated group-by (each map
    task sends one running count per sample it saw), so the hot sample costs
    nothing extra; the total row count is a scalar subquery.
    """
    total = hplc_peak.select(F.count(F.lit(1))).scalar()
    counts = hplc_peak.groupBy("sample").agg(F.count(F.lit(1)).alias("rows"))
    return counts.where(F.col("rows") >= F.lit(share) * total).select(
        "sample", "rows", (F.col("rows") / total).alias("share"))


# Features of an injection's peak profile compared with its assay's usual profile.
PROFILE_FEATURES = ("peaks", "main_percent_area", "main_rt", "total_percent_area")
# Modified z-score above which an injection is flagged (Iglewicz and Hoaglin).
ANOMALY_CUTOFF = 3.5
# Smallest spread assumed for a feature, as a share of its median: a feature
# that is nearly constant (total area close to 100 %) is not flagged for a
# difference at the resolution of the measurement.
MIN_RELATIVE_SCALE = 0.01


# Peaks of one (sample, assay, experiment) acquired further apart than this
# belong to different injections.
INJECTION_GAP = "INTERVAL 60 SECONDS"
# Width of the time buckets a (sample, assay, experiment) timeline is cut into
# before runs are found; any width gives the same injections.
INJECTION_BUCKET = "hour"


def injections(hplc_peak: DataFrame, gap: str = INJECTION_GAP, bucket: str = INJECTION_BUCKET) -> DataFrame:
    """Peak rows of the four assays tagged with the start time of their injection.

    An injection is a run of peaks of one (sample, assay, experiment) whose
    acquisition times follow each other within ``gap``. A reference standard
    injected with every sequence can hold a large share of all rows under
    one key, so runs are not found over a key's whole timeline in one task:

    1. the timeline is cut into ``bucket``-wide pieces and runs are found
       inside each piece by a window over (key, bucket);
    2. each piece is summed up in one row (first and last time, number of
       runs, start of its last run);
    3. a window over those summary rows, one per bucket of a key, decides
       whether a piece's first run continues the previous piece's last run
       and carries the start of a run across any number of pieces;
    4. the rows take their run's start from their own piece or, for the
       first run of a continuing piece, from the summary.
    """
    # Keys without NULLs (a missing experiment is a key of its own), so the
    # join back is a plain equi-join on the columns the rows are already
    # partitioned by and the peak rows are shuffled only once.
    keys = ["sample", "assay_type", "_no_entry", "_entry"]
    rows = hplc_peak.where(F.col("assay_type").isin(list(HPLC_ASSAYS))).select(
        "*",
        F.col("entry_id").isNull().alias("_no_entry"),
        F.coalesce(F.col("entry_id"), F.lit("")).alias("_entry"),
        F.date_trunc(bucket, F.col("acquired_at")).alias("_bucket"))
    local = Window.partitionBy(*keys, "_bucket").orderBy("acquired_at")
    prev = F.lag("acquired_at").over(local)
    starts = rows.withColumn(
        "_start", prev.isNull() | ((F.col("acquired_at") - prev) > F.expr(gap)))
    upto = local.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    tagged = starts.select(
        "*",
        F.sum(F.col("_start").cast("int")).over(upto).alias("_run"),
        F.max(F.when(F.col("_start"), F.col("acquired_at"))).over(upto).alias("_run_start"),
    )

    pieces = tagged.groupBy(*keys, "_bucket").agg(
        F.min("acquired_at").alias("_first"),
        F.max("acquired_at").alias("_last"),
        F.max("_run").alias("_runs"),
        F.max("_run_start").alias("_last_start"),
    )
    timeline = Window.partitionBy(*keys).orderBy("_bucket")
    prev_last = F.lag("_last").over(timeline)
    pieces = pieces.withColumn(
        "_cont", prev_last.isNotNull() & ~((F.col("_first") - prev_last) > F.expr(gap)))
    # Start of the last run of each piece, carried through pieces that are one
    # continuing run from end to end.
    own = F.when(~(F.col("_cont") & (F.col("_runs") == 1)), F.col("_last_start"))
    pieces = pieces.withColumn(
        "_carried", F.last(own, ignorenulls=True).over(
            timeline.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    pieces = pieces.select(
        *[F.col(k).alias(f"_p_{k}") for k in keys], F.col("_bucket").alias("_p_bucket"),
        F.when(F.col("_cont"), F.lag("_carried").over(timeline)).otherwise(F.col("_first")).alias("_first_start"),
    )

    on = [F.col(k) == F.col(f"_p_{k}") for k in keys] + [F.col("_bucket") == F.col("_p_bucket")]
    joined = tagged.join(pieces, on, "inner")
    injected_at = F.when(F.col("_run") == 1, F.col("_first_start")).otherwise(F.col("_run_start"))
    return joined.select(*hplc_peak.columns, injected_at.alias("injected_at"))


def injection_profiles(hplc_peak: DataFrame) -> DataFrame:
    """One row per injection with the features of its peak profile.

    Distinct peaks are taken first, so a re-exported duplicate peak does not
    count twice; the features are then plain partial aggregates (count, max
    over a struct, sum), so even an injection with very many peaks is
    reduced on every map task and never gathered into one task.
    """
    keys = ["sample", "assay_type", "entry_id", "injected_at"]
    peaks = injections(hplc_peak).select(*keys, "peak_number", "percent_area", "retention_time").distinct()
    grouped = peaks.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("peaks"),
        F.max(F.struct(F.col("percent_area").alias("a"), F.col("retention_time").alias("rt"))).alias("_main"),
        F.sum(F.coalesce(F.col("percent_area"), F.lit(0.0))).alias("_total"),
    )
    return grouped.select(
        *keys,
        F.col("peaks").cast("int").alias("peaks"),
        F.col("_main.a").alias("main_percent_area"),
        F.col("_main.rt").alias("main_rt"),
        F.col("_total").cast("double").alias("total_percent_area"),
    )


def peak_profile_anomalies(hplc_peak: DataFrame, cutoff: float = ANOMALY_CUTOFF) -> DataFrame:
    """Injections whose profile departs from the usual profile of their assay.

    For each feature the assay's median and median absolute deviation (MAD)
    are taken over all its injections (approximate quantiles, mergeable);
    an injection's modified z-score is 0.6745 * |x - median| / MAD, or
    |x - median| / (1.2533 * mean absolute deviation) where the MAD is 0,
    with the spread never taken below ``MIN_RELATIVE_SCALE`` of the median.
    The score is the largest of the features' scores; ``feature`` names it.
    Every injection is returned with ``anomalous`` set when the score
    exceeds ``cutoff``. The per-assay tables are broadcast: they hold one row
    for each of ``HPLC_ASSAYS``, whatever the size of the peak table.
    """
    prof = reuse(injection_profiles(hplc_peak), "injection-profiles")
    med = prof.groupBy("assay_type").agg(*[
        F.percentile_approx(F.col(f).cast("double"), 0.5, 10000).alias(f"_med_{f}") for f in PROFILE_FEATURES])
    dev = prof.join(F.broadcast(med), "assay_type")
    spread = dev.groupBy("assay_type").agg(
        *[F.percentile_approx(F.abs(F.col(f) - F.col(f"_med_{f}")), 0.5, 10000).alias(f"_mad_{f}")
          for f in PROFILE_FEATURES],
        *[F.avg(F.abs(F.col(f) - F.col(f"_med_{f}"))).alias(f"_mean_{f}") for f in PROFILE_FEATURES])
    usual = med.join(F.broadcast(spread), "assay_type")
    scored = prof.join(F.broadcast(usual), "assay_type")
    scores = []
    for f in PROFILE_FEATURES:
        gap = F.abs(F.col(f) - F.col(f"_med_{f}"))
        mad, mean_ad = F.col(f"_mad_{f}"), F.col(f"_mean_{f}")
        scale = F.when(mad > 0, mad / F.lit(0.6745)).otherwise(F.lit(1.2533) * mean_ad)
        scale = F.greatest(scale, F.lit(MIN_RELATIVE_SCALE) * F.abs(F.col(f"_med_{f}")))
        z = F.when(scale > 0, gap / scale).otherwise(F.lit(0.0))
        scores.append(F.struct(F.coalesce(z, F.lit(0.0)).alias("z"), F.lit(f).alias("feature")))
    worst = F.greatest(*scores)
    out = scored.select("sample", "assay_type", "entry_id", "injected_at", *PROFILE_FEATURES,
                        worst["z"].alias("score"), worst["feature"].alias("feature"))
    return out.withColumn("anomalous", F.col("score") > F.lit(cutoff))
