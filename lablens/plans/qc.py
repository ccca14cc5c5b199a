"""The QC dashboard and the per-lot assay panels it is built from.

Plan shape: cohort batches -> newest lot per batch -> the set of lot and
resolved-parent ids -> every result table is narrowed to that set by a
semi-join at the scan, then reduced to one row per (sample[, assay])
with a partial aggregation -> joins on the lot id -> sort by batch name.

Each result table is scanned once. All four HPLC assays come out of one
grouped aggregation over the peak table instead of one pass per assay, and
no step multiplies replicate rows that must be removed later.

"Any one row" choices (replicate results, tied peaks, equally new lots) are
made repeatable: the newest result row wins, then the greatest values in
column order; see ``lablens.operators.pick.top_row``.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lablens.functions.expressions import by_lineage, calibrated_size, fallback
from lablens.functions.predicates import is_false
from lablens.operators.joins import full_pairing, restrict, union_all
from lablens.operators.pick import best_rows, newest_row, top_row, widen
from lablens.plans.cohort import DEFAULT_MW_TARGET, batch_cohort
from lablens.session import reuse

Tables = Mapping[str, DataFrame]

HPLC_ASSAYS = ("SEC", "SCX", "HIC", "SMAC")
CE_NON_REDUCED = "CE NR"
PEAK_METRICS = ("purity", "rt_min", "height", "area", "entry_id")

Narrowing = Callable[[DataFrame, str], DataFrame]


# ---------------------------------------------------------------------------
# Lots
# ---------------------------------------------------------------------------

def curated_lots(final_product: DataFrame) -> DataFrame:
    """The curated product view: lots whose archived flag is false."""
    return final_product.where(is_false("archived"))


def latest_lot(source_batch: DataFrame, final_product: DataFrame,
               mw_target: float = DEFAULT_MW_TARGET) -> DataFrame:
    """Each cohort batch's newest registered lot, archived or not.

    A NULL creation time counts as newest; among equally new lots the
    greatest id wins. ``curated`` tells whether that lot is in the curated
    view; the dashboard drops batches whose newest lot is not.
    """
    cohort_ids = batch_cohort(source_batch, mw_target).select(F.col("id").alias("source_batch_id"))
    lots = final_product.select(
        "source_batch_id", F.col("id").alias("final_product_id"), "parent_product_id", "created_at", "archived"
    ).join(cohort_ids, "source_batch_id", "left_semi")
    newest = newest_row(lots, ["source_batch_id"], "created_at", ["final_product_id"])
    return newest.select(
        "source_batch_id", "final_product_id", "parent_product_id", "created_at",
        F.coalesce(is_false("archived"), F.lit(False)).alias("curated"),
    )


def resolved_lots(tables: Tables, mw_target: float = DEFAULT_MW_TARGET) -> DataFrame:
    """Newest curated lot per cohort batch, with its parent resolved one hop.

    Columns: source_batch_id, final_product_id, parent_link (as stored),
    parent_product_id (the curated parent lot, else NULL), lot_format.
    """
    lots = latest_lot(tables["source_batch"], tables["final_product"], mw_target).where("curated")
    curated = curated_lots(tables["final_product"])
    fmt = curated.select(F.col("id").alias("final_product_id"), F.col("format").alias("lot_format"))
    parents = curated.select(F.col("id").alias("parent_product_id"), F.col("id").alias("parent_link"))
    resolved = (
        lots.select("source_batch_id", "final_product_id", F.col("parent_product_id").alias("parent_link"))
        .join(fmt, "final_product_id", "left")
        .join(parents, "parent_link", "left")
        .select("source_batch_id", "final_product_id", "parent_link", "parent_product_id", "lot_format")
    )
    # One row per cohort batch, read by every panel: computed once.
    return reuse(resolved, "cohort_lots")


def sample_set(lots: DataFrame) -> DataFrame:
    """Lot ids and resolved parent ids, as one column ``sample``."""
    own = lots.select(F.col("final_product_id").alias("sample"))
    par = lots.where(F.col("parent_product_id").isNotNull()).select(F.col("parent_product_id").alias("sample"))
    return own.unionByName(par).distinct()


def panel_narrowing(lots: DataFrame) -> Narrowing:
    """How result tables are cut down to the cohort's lots and parents.

    Each result table is semi-joined with the ids of the cohort's lots and
    their parents where it is scanned. The ids are materialised, so their
    size is known: a small cohort is broadcast, a large one is joined by lot
    id, which is also how the reductions that follow need the rows.
    """
    keep = reuse(sample_set(lots), "cohort-samples")
    return lambda df, key: restrict(df, key, keep, "sample")


def parent_lookup(final_product: DataFrame) -> DataFrame:
    """Every curated lot with its curated parent resolved one hop."""
    curated = curated_lots(final_product)
    parents = curated.select(F.col("id").alias("_pid"), F.col("created_at").alias("parent_created_at"))
    joined = curated.select("id", "parent_product_id").join(
        parents, F.col("parent_product_id") == F.col("_pid"), "left")
    return joined.select(
        "id", "parent_product_id", F.col("_pid").alias("parent_found_id"), "parent_created_at",
        F.when(F.col("parent_product_id").isNull(), F.lit("none"))
        .when(F.col("_pid").isNotNull(), F.lit("found"))
        .otherwise(F.lit("unresolved")).alias("link_state"),
    )


# ---------------------------------------------------------------------------
# One row per lot from replicate result tables
# ---------------------------------------------------------------------------

def one_row_per_sample(results: DataFrame, key: str, ts: str = "created_at") -> DataFrame:
    """One whole result row per sample: the newest, ties by the other columns."""
    return top_row(results, [key], [F.col(ts)])


def yields_row(product_results: DataFrame) -> DataFrame:
    return one_row_per_sample(product_results, "final_product_id")


YIELD_COLUMNS = ["expression_yield_ugml", "total_protein_quantity_mg", "corrected_concentration_mgml"]


def sample_yields(tables: Tables, narrow: Narrowing) -> DataFrame:
    """One product-result row per sample: its yields and concentration."""
    results = yields_row(narrow(tables["product_results"], "final_product_id"))
    return results.select(F.col("final_product_id").alias("sample"), *YIELD_COLUMNS)


def lot_yields_frame(tables: Tables, lots: DataFrame, narrow: Narrowing | None = None,
                     per_sample: DataFrame | None = None) -> DataFrame:
    """Yields of each lot, with the parent fallbacks of the dashboard.

    Expression yield falls back to the parent's when the lot's own is NULL.
    Capture yield is the lot's own quantity when the stored parent link is
    NULL, otherwise the resolved parent's (NULL when the link dangles).
    ``per_sample`` may supply the per-sample yields (a table holding
    ``sample`` and the yield columns, as ``sample_panels`` does), so that
    the result table is not read again.
    """
    results = per_sample if per_sample is not None else sample_yields(tables, narrow or panel_narrowing(lots))
    own = results.select(
        F.col("sample").alias("final_product_id"),
        F.col("expression_yield_ugml").alias("own_exp"),
        F.col("total_protein_quantity_mg").alias("own_total"),
        F.col("corrected_concentration_mgml").alias("own_conc"),
    )
    par = results.select(
        F.col("sample").alias("parent_product_id"),
        F.col("expression_yield_ugml").alias("par_exp"),
        F.col("total_protein_quantity_mg").alias("par_total"),
    )
    joined = lots.join(own, "final_product_id", "left").join(par, "parent_product_id", "left")
    return joined.select(
        *lots.columns,
        fallback("own_exp", "par_exp").alias("exp_ug_ml"),
        by_lineage("parent_link", "own_total", "par_total").alias("yield_off_capture"),
        F.col("own_total").alias("final_yield_mg"),
        F.col("own_conc").alias("conc_mg_ml"),
    )


def lot_yields(tables: Tables, mw_target: float = DEFAULT_MW_TARGET) -> DataFrame:
    return lot_yields_frame(tables, resolved_lots(tables, mw_target)).select(
        "final_product_id", "parent_product_id", "exp_ug_ml", "yield_off_capture", "final_yield_mg", "conc_mg_ml")


def stability_panel(stability: DataFrame) -> DataFrame:
    """One whole stability row per sample, with report names."""
    one = one_row_per_sample(stability, "sample_id")
    return one.select(
        F.col("sample_id").alias("sample"),
        F.col("tm1_c").alias("tm"),
        F.col("z_ave_dia_nm").alias("z_ave_diameter"),
        F.col("pdi"),
        F.col("tagg_266_c").alias("tagg_266"),
        F.col("tagg_473_c").alias("tagg_473"),
    )


def polyreactivity_panel(polyreactivity: DataFrame) -> DataFrame:
    """One whole polyreactivity row per lot: insulin and DNA binding."""
    one = one_row_per_sample(polyreactivity, "final_product_id")
    return one.select(
        "final_product_id",
        F.col("insulin_positive_control").alias("polyins_pct_pos"),
        F.col("insulin_average_od").alias("polyins_od"),
        F.col("insulin_cv").alias("polyins_cv"),
        F.col("entry_id").alias("polyins_exp_id"),
        F.col("dna_positive_control").alias("polydna_pct_pos"),
        F.col("dna_average_od").alias("polydna_od"),
        F.col("dna_cv").alias("polydna_cv"),
    )


def ac_sins_panel(ac_sins: DataFrame) -> DataFrame:
    """One whole AC-SINS row per lot: peak wavelength, shift and percent of control."""
    one = one_row_per_sample(ac_sins, "final_product_id")
    return one.select(
        "final_product_id",
        F.col("average_max_nm_od").alias("acsins_avg_nm"),
        F.col("wavelength_shift_relative_to_pbs_control").alias("acsins_shift_pbs"),
        F.col("positive_control").alias("acsins_pct_pos"),
    )


AC_SINS_COLUMNS = ["acsins_avg_nm", "acsins_shift_pbs", "acsins_pct_pos",
                   "pacsins_avg_nm", "pacsins_shift_pbs", "pacsins_pct_pos"]


def _with_ac_sins(report: DataFrame, tables: Tables, narrow: Narrowing) -> DataFrame:
    """Own and parent AC-SINS panels joined onto the report by lot and parent id."""
    panel = ac_sins_panel(narrow(tables["ac_sins"], "final_product_id"))
    parent = panel.select(F.col("final_product_id").alias("parent_product_id"),
                          *[F.col(c).alias(f"p{c}") for c in AC_SINS_COLUMNS[:3]])
    return report.join(panel, "final_product_id", "left").join(parent, "parent_product_id", "left")


# ---------------------------------------------------------------------------
# CE and HPLC main peaks
# ---------------------------------------------------------------------------

def ce_top(ce_peak: DataFrame, strict_gel: bool = False) -> DataFrame:
    """Per sample: the highest non-reduced purity and a size at that purity.

    The maximum is taken over 'CE NR' rows only. By default the size may
    come from a row of any gel at that purity (the size is the largest
    such size). With ``strict_gel`` only non-reduced rows supply it.

    Two partial aggregations and no join back: first per (sample, purity),
    keeping the largest size and whether a non-reduced row is present, then
    per sample keeping the top purity that has one.
    """
    ce = ce_peak.where(F.col("purity").isNotNull())
    nr = F.col("gel_types") == F.lit(CE_NON_REDUCED)
    if strict_gel:
        ce = ce.where(nr)
    by_purity = ce.groupBy("sample", "purity").agg(
        F.max(F.coalesce(nr, F.lit(False))).alias("_has_nr"),
        F.max("size_kda").alias("_size"),
    ).where("_has_nr")
    top = by_purity.groupBy("sample").agg(F.max(F.struct("purity", "_size")).alias("_t"))
    return top.select("sample", F.col("_t.purity").alias("ce_purity"), F.col("_t._size").alias("ce_kda"))


def ce_main_peak(ce_peak: DataFrame, final_product: DataFrame, strict_gel: bool = False) -> DataFrame:
    """CE main peak per sample with the size corrected for the lot's format.

    The correction uses the format of the sample's curated lot; a sample
    that is not a curated lot is not corrected.
    """
    fmt = curated_lots(final_product).select(F.col("id").alias("sample"), F.col("format").alias("_fmt"))
    top = ce_top(ce_peak, strict_gel).join(fmt, "sample", "left")
    return top.select(
        "sample", "ce_purity", "ce_kda", calibrated_size("ce_kda", "_fmt").alias("corrected_ce_kda"))


def ce_corrected_size(ce_peak: DataFrame, final_product: DataFrame) -> DataFrame:
    """Every CE peak of a curated lot with its format-corrected size."""
    fmt = curated_lots(final_product).select(F.col("id").alias("sample"), "format")
    rows = ce_peak.join(fmt, "sample", "inner")
    return rows.select(
        "sample", "gel_types", "purity", "size_kda", "format",
        calibrated_size("size_kda", "format").alias("corrected_kda"))


def main_peaks(hplc_peak: DataFrame, assays=HPLC_ASSAYS) -> DataFrame:
    """Main peak per (sample, assay): the largest percent area and its row.

    Only exact assay names count. Ties are broken by retention time,
    height, area and entry id (largest first), which keeps the metrics of
    one real peak together.
    """
    peaks = hplc_peak.where(F.col("assay_type").isin(list(assays)) & F.col("percent_area").isNotNull())
    peaks = peaks.select(
        "sample", "assay_type",
        F.col("percent_area").alias("purity"),
        F.col("retention_time").alias("rt_min"),
        "height", "area", "entry_id",
    )
    return top_row(peaks, ["sample", "assay_type"])


def main_peak(hplc_peak: DataFrame, assay: str) -> DataFrame:
    """Main peak of one assay per sample."""
    return main_peaks(hplc_peak, [assay]).drop("assay_type")


def main_peaks_wide(peaks: DataFrame, metrics=PEAK_METRICS) -> DataFrame:
    """One row per sample with each assay's main peak side by side."""
    return widen(peaks, "sample", "assay_type", HPLC_ASSAYS, metrics)


def hplc_main_peak_wide(hplc_peak: DataFrame) -> DataFrame:
    wide = main_peaks_wide(main_peaks(hplc_peak), ("purity", "rt_min", "height", "area"))
    return wide


def max_percent_area_per_sample(hplc_peak: DataFrame) -> DataFrame:
    """Largest percent area and peak count per (sample, assay as stored)."""
    return hplc_peak.groupBy("sample", "assay_type").agg(
        F.max("percent_area").alias("max_percent_area"),
        F.count(F.lit(1)).alias("peaks"),
    )


def best_sec_peaks(hplc_peak: DataFrame) -> DataFrame:
    """Every SEC row tying for its sample's largest percent area."""
    sec = hplc_peak.where(F.col("assay_type") == F.lit("SEC")).drop("assay_type")
    return best_rows(sec, ["sample"], "percent_area")


# ---------------------------------------------------------------------------
# Parent panels and the dashboard
# ---------------------------------------------------------------------------

def _assay_frames(tables: Tables, narrow: Narrowing) -> dict[str, DataFrame]:
    """Per-sample panels, each narrowed to the cohort (see ``panel_narrowing``) before reducing."""
    return {
        "peaks": main_peaks_wide(main_peaks(narrow(tables["hplc_peak"], "sample"))),
        "stability": stability_panel(narrow(tables["stability"], "sample_id")),
        "poly": polyreactivity_panel(narrow(tables["polyreactivity"], "final_product_id")).withColumnRenamed(
            "final_product_id", "sample"),
        "ce": ce_top(narrow(tables["ce_peak"], "sample")),
        "yields": sample_yields(tables, narrow),
    }


def sample_panels(tables: Tables, lots: DataFrame, narrow: Narrowing | None = None) -> DataFrame:
    """One row per cohort sample (lot or parent) with all four panels side by side.

    A lot's own panels and its parent's come from this one table, joined
    once by lot id and once by parent id. It is materialised once (see
    ``lablens.session.reuse``), so each result table is scanned and reduced
    a single time for both uses; left as two lazy branches, column pruning
    would make them differ and Spark would compute each panel twice.
    Columns: sample, the stability, CE and polyreactivity panels, the
    product-result yields, and ``<assay>_<metric>`` for the four HPLC main
    peaks.
    """
    frames = _assay_frames(tables, narrow or panel_narrowing(lots))
    wide = (
        frames["peaks"].join(frames["stability"], "sample", "full")
        .join(frames["poly"], "sample", "full")
        .join(frames["ce"], "sample", "full")
        .join(frames["yields"], "sample", "full")
    )
    # Without the broadcast narrowing the panels cover every sample; keep the cohort's only.
    wide = restrict(wide, "sample", sample_set(lots))
    return reuse(wide, "cohort_panels")


def parent_panel(tables: Tables, lots: DataFrame, panels: DataFrame | None = None) -> DataFrame:
    """All seven parent-lot panels, keyed by the child lot id."""
    panels = panels if panels is not None else sample_panels(tables, lots)
    parent = panels.select(
        F.col("sample").alias("parent_product_id"),
        F.col("ce_purity").alias("pce_purity"), F.col("ce_kda").alias("pce_kda"),
        *[F.col(f"{a}_{m}").alias(f"p{a}_{m}") for a in ("sec", "scx", "hic", "smac") for m in PEAK_METRICS],
        F.col("polyins_pct_pos").alias("ppolyins_pct_pos"), F.col("polyins_od").alias("ppolyins_od"),
        F.col("polydna_pct_pos").alias("ppolydna_pct_pos"), F.col("polydna_od").alias("ppolydna_od"),
    )
    base = lots.select("final_product_id", "parent_product_id")
    return base.join(parent, "parent_product_id", "left").withColumnRenamed("psec_entry_id", "psec_experiment_id")


PARENT_PANEL_COLUMNS = [
    "final_product_id", "parent_product_id", "pce_purity", "pce_kda",
    "psec_purity", "psec_rt_min", "psec_height", "psec_area", "psec_experiment_id",
    "pscx_purity", "pscx_rt_min", "pscx_height", "pscx_area",
    "phic_purity", "phic_rt_min", "phic_height", "phic_area",
    "psmac_purity", "psmac_rt_min", "psmac_height", "psmac_area",
    "ppolyins_pct_pos", "ppolyins_od", "ppolydna_pct_pos", "ppolydna_od",
]


def parent_assay_panel(tables: Tables, mw_target: float = DEFAULT_MW_TARGET) -> DataFrame:
    lots = resolved_lots(tables, mw_target)
    return parent_panel(tables, lots).select(*PARENT_PANEL_COLUMNS)


DASHBOARD_COLUMNS = [
    "source_batch_id", "source_batch_name", "source_batch_date", "project", "dna_ratio", "cell",
    "afuco", "vol", "format", "pi", "mw", "ext_coeff", "final_product_id", "parent_product_id",
    "exp_ug_ml", "yield_off_capture", "final_yield_mg", "conc_mg_ml", "tm", "z_ave_diameter", "pdi",
    "tagg_266", "tagg_473", "corrected_ce_kda", "ce_purity", "ce_kda",
    "sec_purity", "sec_rt_min", "sec_height", "sec_area", "scx_purity", "scx_rt_min", "scx_height",
    "scx_area", "hic_purity", "hic_rt_min", "hic_height", "hic_area", "smac_purity", "smac_rt_min",
    "smac_height", "smac_area", "polyins_pct_pos", "polyins_od", "polyins_cv", "polyins_exp_id",
    "polydna_pct_pos", "polydna_od", "polydna_cv", "psec_purity", "psec_rt_min", "psec_height",
    "psec_area", "sec_experiment_id",
]

EXTRA_PARENT_COLUMNS = [
    "pscx_purity", "pscx_rt_min", "pscx_height", "pscx_area",
    "phic_purity", "phic_rt_min", "phic_height", "phic_area",
    "psmac_purity", "psmac_rt_min", "psmac_height", "psmac_area",
    "pce_purity", "pce_kda", "ppolyins_pct_pos", "ppolyins_od", "ppolydna_pct_pos", "ppolydna_od",
]


def qc_dashboard(tables: Tables, mw_target: float = DEFAULT_MW_TARGET,
                 all_parent_panels: bool = False, sort: bool = True, ac_sins: bool = False) -> DataFrame:
    """One QC row per cohort batch whose newest lot is curated.

    The panels of lots and parents come from one per-sample table
    (``sample_panels``), joined by lot id and by parent id; it holds one
    row per sample, so no join multiplies rows. With ``ac_sins`` the optional AC-SINS export is
    read too and its own and parent panels follow the polyreactivity
    columns.
    """
    lots = resolved_lots(tables, mw_target)
    narrow = panel_narrowing(lots)
    panels = sample_panels(tables, lots, narrow)
    yields = lot_yields_frame(tables, lots, narrow, per_sample=panels)
    batches = batch_cohort(tables["source_batch"], mw_target).select(
        F.col("id").alias("source_batch_id"),
        F.col("name").alias("source_batch_name"),
        "source_batch_date", "project",
        F.col("source_batch_ratio_chain_1234").alias("dna_ratio"),
        F.col("expression_system").alias("cell"),
        F.col("afucosylated").alias("afuco"),
        F.col("volume_ml").alias("vol"),
        "format",
        F.col("final_protein_complex_pi_computed").alias("pi"),
        F.col("final_protein_complex_mw_computed").alias("mw"),
        F.col("final_protein_complex_ext_coeff_computed").alias("ext_coeff"),
    )
    own = panels.withColumnRenamed("sample", "final_product_id").drop(
        *[f"{a}_entry_id" for a in ("sec", "scx", "hic", "smac")], *YIELD_COLUMNS)
    parent = parent_panel(tables, lots, panels).drop("parent_product_id")

    report = (
        yields.join(batches, "source_batch_id", "inner")
        .join(own, "final_product_id", "left")
        .join(parent, "final_product_id", "left")
        .withColumn("corrected_ce_kda", calibrated_size("ce_kda", "lot_format"))
        .withColumnRenamed("psec_experiment_id", "sec_experiment_id")
    )
    cols = DASHBOARD_COLUMNS + (EXTRA_PARENT_COLUMNS if all_parent_panels else [])
    if ac_sins:
        report = _with_ac_sins(report, tables, narrow)
        at = cols.index("polydna_cv") + 1
        cols = cols[:at] + AC_SINS_COLUMNS + cols[at:]
    report = report.select(*cols)
    if sort:
        report = report.orderBy(F.col("source_batch_name").asc_nulls_last())
    return report


def qc_dashboard_with_parent_panels(tables: Tables, mw_target: float = DEFAULT_MW_TARGET) -> DataFrame:
    full = qc_dashboard(tables, mw_target, all_parent_panels=True, sort=False)
    return full.select(
        "source_batch_id", "final_product_id", "parent_product_id", "sec_purity", "psec_purity",
        "pscx_purity", "phic_purity", "psmac_purity", "pce_purity", "pce_kda",
        "ppolyins_pct_pos", "ppolyins_od", "ppolydna_pct_pos", "ppolydna_od",
        "source_batch_name",
    ).orderBy(F.col("source_batch_name").asc_nulls_last()).drop("source_batch_name")


def lot_profile(tables: Tables, mw_target: float = DEFAULT_MW_TARGET) -> DataFrame:
    """Batch metadata, yields and stability of each cohort batch's newest lot."""
    lots = resolved_lots(tables, mw_target)
    narrow = panel_narrowing(lots)
    yields = lot_yields_frame(tables, lots, narrow)
    batches = batch_cohort(tables["source_batch"], mw_target).select(
        F.col("id").alias("source_batch_id"), F.col("name").alias("source_batch_name"),
        "project", "format", F.col("volume_ml").alias("vol"),
        F.col("final_protein_complex_mw_computed").alias("mw"))
    stab = stability_panel(narrow(tables["stability"], "sample_id")).withColumnRenamed("sample", "final_product_id")
    out = yields.join(batches, "source_batch_id", "inner").join(stab, "final_product_id", "left")
    return out.select(
        "source_batch_id", "source_batch_name", "project", "format", "vol", "mw", "final_product_id",
        "parent_product_id", "exp_ug_ml", "yield_off_capture", "final_yield_mg", "conc_mg_ml",
        "tm", "z_ave_diameter", "pdi", "tagg_266", "tagg_473")


def lot_profile_with_harvest(tables: Tables, mw_target: float = DEFAULT_MW_TARGET) -> DataFrame:
    """The lot profile with the batch's latest harvest and one LC-MS comment on the lot itself."""
    profile = reuse(lot_profile(tables, mw_target), "lot-profile")
    harvests = top_row(
        restrict(tables["cell_results"], "source_batch_id", profile), ["source_batch_id"],
        ["actual_supernatant_harvest_date"]).select(
        "source_batch_id", F.col("actual_supernatant_harvest_date").alias("harvest_date"),
        F.col("source_batch_scientist").alias("scientist"))
    comments = restrict(tables["lc_ms"], "sample_id", profile, "final_product_id").groupBy(
        F.col("sample_id").alias("final_product_id")).agg(F.max("comment").alias("lc_ms_comment"))
    return profile.join(harvests, "source_batch_id", "left").join(comments, "final_product_id", "left").select(
        *profile.columns, "harvest_date", "scientist", "lc_ms_comment")


def lot_ac_sins(final_product: DataFrame, ac_sins: DataFrame) -> DataFrame:
    """AC-SINS results of every curated lot and of its curated parent lot."""
    lots = curated_lots(final_product)
    parents = lots.select(F.col("id").alias("parent_product_id"))
    panel = reuse(ac_sins_panel(ac_sins), "ac-sins-panel")
    names = {"acsins_avg_nm": "ac_sins_average_nm", "acsins_shift_pbs": "ac_sins_nm_shift_pbsc",
             "acsins_pct_pos": "ac_sins_pct_pos_control"}
    own = panel.select("final_product_id", *[F.col(c).alias(name) for c, name in names.items()])
    par = parents.join(panel, F.col("parent_product_id") == F.col("final_product_id"), "left").select(
        F.col("parent_product_id").alias("_parent"), *[F.col(c).alias(f"p{name}") for c, name in names.items()])
    rows = lots.select(F.col("id").alias("final_product_id"), "parent_product_id")
    return rows.join(own, "final_product_id", "left").join(
        par, F.col("parent_product_id") == F.col("_parent"), "left").select(
        "final_product_id", F.col("_parent").alias("parent_product_id"), *names.values(),
        *[f"p{name}" for name in names.values()])


def cohort_hplc_peaks(tables: Tables, mw_target: float = DEFAULT_MW_TARGET) -> DataFrame:
    """Every HPLC row of the cohort's newest lots and their parents, unchanged."""
    return panel_narrowing(resolved_lots(tables, mw_target))(tables["hplc_peak"], "sample")


def assay_coverage_by_batch(tables: Tables, mw_target: float = DEFAULT_MW_TARGET) -> DataFrame:
    """Which panels hold data for each cohort batch's newest curated lot.

    All sources are tagged and unioned into one (sample, panel) table, so
    the flags come out of a single aggregation.
    """
    lots = resolved_lots(tables, mw_target)
    keep = lots.select(F.col("final_product_id").alias("sample"))
    hplc = tables["hplc_peak"].where(
        F.col("assay_type").isin(list(HPLC_ASSAYS)) & F.col("percent_area").isNotNull())
    tagged = union_all([
        tables["product_results"].select(F.col("final_product_id").alias("sample"), F.lit("results").alias("panel")),
        tables["stability"].select(F.col("sample_id").alias("sample"), F.lit("stability").alias("panel")),
        tables["polyreactivity"].select(F.col("final_product_id").alias("sample"), F.lit("polyreactivity").alias("panel")),
        tables["ce_peak"].where((F.col("gel_types") == F.lit(CE_NON_REDUCED)) & F.col("purity").isNotNull())
        .select("sample", F.lit("ce").alias("panel")),
        hplc.select("sample", F.lower("assay_type").alias("panel")),
    ])
    present = restrict(tagged, "sample", keep).distinct()
    panels = ["results", "stability", "polyreactivity", "ce", "sec", "scx", "hic", "smac"]
    flags = present.groupBy("sample").agg(
        *[F.max(F.col("panel") == F.lit(p)).alias(f"has_{p}") for p in panels])
    out = lots.join(flags.withColumnRenamed("sample", "final_product_id"), "final_product_id", "left")
    flag_cols = [F.coalesce(F.col(f"has_{p}"), F.lit(False)).alias(f"has_{p}") for p in panels]
    out = out.select("source_batch_id", "final_product_id", *flag_cols)
    count = sum((F.col(f"has_{p}").cast("int") for p in panels), F.lit(0))
    return out.withColumn("panels", count.cast("int"))


def sec_purity_by_format(tables: Tables, mw_target: float = DEFAULT_MW_TARGET) -> DataFrame:
    """SEC main-peak purity of cohort lots summarised by the batch's format."""
    lots = resolved_lots(tables, mw_target)
    sec = main_peak(panel_narrowing(lots)(tables["hplc_peak"], "sample"), "SEC")
    batch_fmt = tables["source_batch"].select(F.col("id").alias("source_batch_id"), "format")
    rows = lots.join(sec.withColumnRenamed("sample", "final_product_id"), "final_product_id", "inner").join(
        batch_fmt, "source_batch_id", "left")
    return rows.groupBy("format").agg(
        F.count(F.lit(1)).alias("lots"),
        F.avg("purity").alias("mean_purity"),
        F.min("purity").alias("min_purity"),
        F.max("purity").alias("max_purity"),
    )


def yield_by_expression_system(tables: Tables) -> DataFrame:
    """Mean final yield and concentration per expression system (curated lots)."""
    lots = curated_lots(tables["final_product"]).select(
        F.col("id").alias("final_product_id"), F.col("source_batch_id"))
    batches = tables["source_batch"].select(F.col("id").alias("source_batch_id"), "expression_system")
    results = tables["product_results"].select(
        "final_product_id", "total_protein_quantity_mg", "corrected_concentration_mgml")
    rows = results.join(lots, "final_product_id", "inner").join(batches, "source_batch_id", "inner")
    return rows.groupBy("expression_system").agg(
        F.count_distinct("final_product_id").alias("lots"),
        F.avg("total_protein_quantity_mg").alias("mean_yield_mg"),
        F.avg("corrected_concentration_mgml").alias("mean_conc_mg_ml"),
    )


def product_result_pairing(final_product: DataFrame, polyreactivity: DataFrame) -> DataFrame:
    """Curated lots fully paired with their polyreactivity rows."""
    lots = curated_lots(final_product).select(F.col("id").alias("final_product_id"))
    res = polyreactivity.select(
        F.col("final_product_id").alias("result_product_id"), "insulin_average_od", "dna_average_od")
    return full_pairing(lots, res, "final_product_id", "result_product_id").select(
        "final_product_id", "result_product_id", "insulin_average_od", "dna_average_od")
