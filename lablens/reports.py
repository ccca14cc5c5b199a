"""Runnable reports: one function per report, taking (spark, location, ...).

``location`` is the folder holding the lab exports as ``<table>.parquet``.
Each function reads only the tables it needs, with their declared schemas,
and returns a lazy DataFrame; parameters have the defaults a data team uses
day to day (MW target 150000 Da, no narrowing). Reports that must keep
files (clean copies, stream checkpoints, stored tables) put them under the
shared ``spark.checkpoint.dir`` unless a folder is passed.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from lablens.functions import labels
from lablens.plans import (
    audits,
    cohort,
    composition,
    developability,
    graphs,
    injections,
    lots,
    molecules,
    operations,
    qc,
    sequences,
    trends,
)
from lablens.plans.cohort import DEFAULT_MW_TARGET, DEFAULT_RECENT_DAYS
from lablens.session import scratch_path
from lablens.sources import id_lists
from lablens.sources.lab_tables import load, load_audit, tables_from
from lablens.sources.stored_tables import merge_report

# As-of instant used when a recency filter is run without one: the end of
# the exported history, so repeated runs give the same cohort.
DEFAULT_AS_OF = dt.datetime(2025, 12, 31, 0, 0, 0)


# --- cohorts ---------------------------------------------------------------

def batch_cohort(spark: SparkSession, location: str, mw_target: float = DEFAULT_MW_TARGET) -> DataFrame:
    return cohort.batch_cohort_report(load(spark, location, "source_batch"), mw_target)


def process_cohort(spark: SparkSession, location: str, mw_target: float = DEFAULT_MW_TARGET) -> DataFrame:
    return cohort.process_cohort_report(load(spark, location, "source_process"), mw_target)


def cohort_by_attribute(spark: SparkSession, location: str, mw_target: float = DEFAULT_MW_TARGET,
                        project: str | None = None, fmt: str | None = "format 1") -> DataFrame:
    return cohort.cohort_members(load(spark, location, "source_batch"), load(spark, location, "source_process"),
                                 mw_target, project=project, fmt=fmt)


def cohort_by_names(spark: SparkSession, location: str, mw_target: float = DEFAULT_MW_TARGET,
                    names: str | None = None) -> DataFrame:
    return cohort.cohort_members(load(spark, location, "source_batch"), load(spark, location, "source_process"),
                                 mw_target, names=names)


def cohort_recent_timestamp(spark: SparkSession, location: str, mw_target: float = DEFAULT_MW_TARGET,
                            days: int = DEFAULT_RECENT_DAYS, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return cohort.recent_batches(load(spark, location, "source_batch"), mw_target, days, as_of)


def cohort_recent_date(spark: SparkSession, location: str, mw_target: float = DEFAULT_MW_TARGET,
                       days: int = DEFAULT_RECENT_DAYS, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return cohort.recent_processes(load(spark, location, "source_process"), mw_target, days, as_of)


# --- QC side -----------------------------------------------------------------

def latest_lot(spark: SparkSession, location: str, mw_target: float = DEFAULT_MW_TARGET) -> DataFrame:
    return qc.latest_lot(load(spark, location, "source_batch"), load(spark, location, "final_product"), mw_target)


def lot_yields(spark: SparkSession, location: str, mw_target: float = DEFAULT_MW_TARGET) -> DataFrame:
    return qc.lot_yields(tables_from(spark, location), mw_target)


def lot_profile(spark: SparkSession, location: str, mw_target: float = DEFAULT_MW_TARGET) -> DataFrame:
    return qc.lot_profile(tables_from(spark, location), mw_target)


def qc_dashboard(spark: SparkSession, location: str, mw_target: float = DEFAULT_MW_TARGET) -> DataFrame:
    return qc.qc_dashboard(tables_from(spark, location), mw_target)


def qc_dashboard_with_parent_panels(spark: SparkSession, location: str,
                                    mw_target: float = DEFAULT_MW_TARGET) -> DataFrame:
    return qc.qc_dashboard_with_parent_panels(tables_from(spark, location), mw_target)


def parent_assay_panel(spark: SparkSession, location: str, mw_target: float = DEFAULT_MW_TARGET) -> DataFrame:
    return qc.parent_assay_panel(tables_from(spark, location), mw_target)


def polyreactivity_panel(spark: SparkSession, location: str) -> DataFrame:
    return qc.polyreactivity_panel(load(spark, location, "polyreactivity"))


def one_result_per_lot(spark: SparkSession, location: str) -> DataFrame:
    return qc.one_row_per_sample(load(spark, location, "stability"), "sample_id")


def distinct_result_rows(spark: SparkSession, location: str) -> DataFrame:
    return load(spark, location, "product_results").distinct()


def ce_main_peak(spark: SparkSession, location: str) -> DataFrame:
    return qc.ce_main_peak(load(spark, location, "ce_peak"), load(spark, location, "final_product"))


def ce_main_peak_strict(spark: SparkSession, location: str) -> DataFrame:
    return qc.ce_main_peak(load(spark, location, "ce_peak"), load(spark, location, "final_product"),
                           strict_gel=True)


def ce_corrected_size(spark: SparkSession, location: str) -> DataFrame:
    return qc.ce_corrected_size(load(spark, location, "ce_peak"), load(spark, location, "final_product"))


def sec_main_peak(spark: SparkSession, location: str) -> DataFrame:
    return qc.main_peak(load(spark, location, "hplc_peak"), "SEC")


def scx_main_peak(spark: SparkSession, location: str) -> DataFrame:
    return qc.main_peak(load(spark, location, "hplc_peak"), "SCX")


def hic_main_peak(spark: SparkSession, location: str) -> DataFrame:
    return qc.main_peak(load(spark, location, "hplc_peak"), "HIC")


def smac_main_peak(spark: SparkSession, location: str) -> DataFrame:
    return qc.main_peak(load(spark, location, "hplc_peak"), "SMAC")


def hplc_main_peak_wide(spark: SparkSession, location: str) -> DataFrame:
    return qc.hplc_main_peak_wide(load(spark, location, "hplc_peak"))


def max_percent_area_per_sample(spark: SparkSession, location: str) -> DataFrame:
    return qc.max_percent_area_per_sample(load(spark, location, "hplc_peak"))


def best_peaks_with_ties(spark: SparkSession, location: str) -> DataFrame:
    return qc.best_sec_peaks(load(spark, location, "hplc_peak"))


def cohort_hplc_peaks(spark: SparkSession, location: str, mw_target: float = DEFAULT_MW_TARGET) -> DataFrame:
    return qc.cohort_hplc_peaks(tables_from(spark, location), mw_target)


def parent_lookup(spark: SparkSession, location: str) -> DataFrame:
    return qc.parent_lookup(load(spark, location, "final_product"))


def product_result_pairing(spark: SparkSession, location: str) -> DataFrame:
    return qc.product_result_pairing(load(spark, location, "final_product"), load(spark, location, "polyreactivity"))


def assay_coverage_by_batch(spark: SparkSession, location: str, mw_target: float = DEFAULT_MW_TARGET) -> DataFrame:
    return qc.assay_coverage_by_batch(tables_from(spark, location), mw_target)


def sec_purity_by_format(spark: SparkSession, location: str, mw_target: float = DEFAULT_MW_TARGET) -> DataFrame:
    return qc.sec_purity_by_format(tables_from(spark, location), mw_target)


def yield_by_expression_system(spark: SparkSession, location: str) -> DataFrame:
    return qc.yield_by_expression_system(tables_from(spark, location))


# --- sequences -----------------------------------------------------------------

def entity_chains(spark: SparkSession, location: str, ids: str | None = None) -> DataFrame:
    return sequences.entity_chains(load(spark, location, "entity"), ids)


def cdr_report(spark: SparkSession, location: str, ids: str | None = None) -> DataFrame:
    return sequences.cdr_report(load(spark, location, "entity"), load(spark, location, "variable_chain"), ids)


def entity_registry_number(spark: SparkSession, location: str) -> DataFrame:
    return sequences.entity_registry_number(load(spark, location, "entity"))


def common_light_chain_usage(spark: SparkSession, location: str) -> DataFrame:
    return sequences.common_light_chains(load(spark, location, "entity"), load(spark, location, "variable_chain"))


def cdr3_shared_sequences(spark: SparkSession, location: str) -> DataFrame:
    return sequences.shared_cdr3(load(spark, location, "variable_chain"))


def cdr3_near_duplicates(spark: SparkSession, location: str) -> DataFrame:
    return sequences.cdr3_near_duplicates(load(spark, location, "variable_chain"))


def binder_families(spark: SparkSession, location: str) -> DataFrame:
    """Iterative: rounds are checkpointed under the shared checkpoint folder."""
    return graphs.binder_families(load(spark, location, "entity"))


def lot_lineage_root(spark: SparkSession, location: str) -> DataFrame:
    """Iterative: rounds are checkpointed under the shared checkpoint folder."""
    return graphs.lot_lineage_root(load(spark, location, "final_product"))


# --- sources -----------------------------------------------------------------

def parse_id_lists(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    """Parsed id lists with their status; malformed values are also kept as a quarantine table.

    Without ``output`` the quarantine table goes to a fresh folder under the
    shared checkpoint folder.
    """

    report = id_lists.id_list_report(tables_from(spark, location))
    id_lists.quarantined(report).write.parquet(output or scratch_path(spark, "id-list-quarantine"))
    return report.drop("raw_text")


def load_lab_tables(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    """Load audit; clean and quarantine copies go under ``output``.

    Without ``output`` a fresh folder under the shared checkpoint folder is
    used. The returned counts are computed from the same declared reads.
    """

    out = output or scratch_path(spark, "load_lab_tables")
    return load_audit(spark, location, f"{out}/clean", f"{out}/quarantine")


# --- composition ---------------------------------------------------------------

def process_components(spark: SparkSession, location: str, mw_target: float = DEFAULT_MW_TARGET) -> DataFrame:
    return composition.process_components(tables_from(spark, location), mw_target)


def fc1_slot(spark: SparkSession, location: str, mw_target: float = DEFAULT_MW_TARGET) -> DataFrame:
    return composition.fc_slot(tables_from(spark, location), "fc1", mw_target)


def fc3_slot(spark: SparkSession, location: str, mw_target: float = DEFAULT_MW_TARGET) -> DataFrame:
    return composition.fc_slot(tables_from(spark, location), "fc3", mw_target)


def fab_m_slot(spark: SparkSession, location: str, mw_target: float = DEFAULT_MW_TARGET) -> DataFrame:
    return composition.fab_slot(tables_from(spark, location), "m", mw_target)


def fab_b_slot(spark: SparkSession, location: str, mw_target: float = DEFAULT_MW_TARGET) -> DataFrame:
    return composition.fab_slot(tables_from(spark, location), "b", mw_target)


def fab_a_slot(spark: SparkSession, location: str, mw_target: float = DEFAULT_MW_TARGET) -> DataFrame:
    return composition.fab_slot(tables_from(spark, location), "a", mw_target)


def fab_t_slot(spark: SparkSession, location: str, mw_target: float = DEFAULT_MW_TARGET) -> DataFrame:
    return composition.fab_slot(tables_from(spark, location), "t", mw_target)


def linker_sequences(spark: SparkSession, location: str, mw_target: float = DEFAULT_MW_TARGET) -> DataFrame:
    return composition.linker_sequences(tables_from(spark, location), mw_target)


def composition_report(spark: SparkSession, location: str, mw_target: float = DEFAULT_MW_TARGET) -> DataFrame:
    return composition.composition_report(tables_from(spark, location), mw_target)


def entity_process_usage(spark: SparkSession, location: str, mw_target: float = DEFAULT_MW_TARGET) -> DataFrame:
    return composition.entity_process_usage(tables_from(spark, location), mw_target)


def bispecific_pair_inventory(spark: SparkSession, location: str,
                              mw_target: float = DEFAULT_MW_TARGET) -> DataFrame:
    return composition.bispecific_pair_inventory(tables_from(spark, location), mw_target)


def membership_join_inner(spark: SparkSession, location: str) -> DataFrame:
    return composition.membership_inner(tables_from(spark, location))


def membership_join_left(spark: SparkSession, location: str) -> DataFrame:
    return composition.membership_left(tables_from(spark, location))


def allow_list_join(spark: SparkSession, location: str) -> DataFrame:
    return composition.allow_list_join(tables_from(spark, location))


# --- audits and trends -----------------------------------------------------------

def orphan_results_audit(spark: SparkSession, location: str) -> DataFrame:
    return audits.orphan_results(tables_from(spark, location))


def dangling_link_audit(spark: SparkSession, location: str) -> DataFrame:
    return audits.dangling_links(tables_from(spark, location))


def sample_monthly_sec_trend(spark: SparkSession, location: str, sample: str | None = None) -> DataFrame:
    return trends.sample_monthly_sec_trend(load(spark, location, "hplc_peak"), sample)


def reference_standard_control_limits(spark: SparkSession, location: str, sample: str | None = None) -> DataFrame:
    return trends.control_limits(load(spark, location, "hplc_peak"), sample)


def approx_purity_percentiles(spark: SparkSession, location: str) -> DataFrame:
    return trends.approx_purity_percentiles(load(spark, location, "hplc_peak"))


def approx_distinct_samples(spark: SparkSession, location: str) -> DataFrame:
    return trends.approx_distinct_samples(load(spark, location, "hplc_peak"))


def heavy_hitter_samples(spark: SparkSession, location: str) -> DataFrame:
    return trends.heavy_hitter_samples(load(spark, location, "hplc_peak"))


# --- streams -------------------------------------------------------------------
# Each stream job keeps its table and checkpoint under ``folder`` (by default
# a fresh folder under the shared checkpoint folder). Running it again with
# the same folder after more files have landed resumes where it stopped.

def _stream_paths(spark: SparkSession, name: str, folder: str | None):
    from lablens.streaming.jobs import StreamPaths

    return StreamPaths.under(folder or scratch_path(spark, name))


def hplc_peak_stream_ingest(spark: SparkSession, location: str, folder: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    from lablens.streaming.jobs import run_hplc_peak_ingest

    paths = _stream_paths(spark, "hplc_peak_stream_ingest", folder)
    return run_hplc_peak_ingest(spark, location, paths, max_files_per_trigger)


def sec_main_peak_stream(spark: SparkSession, location: str, folder: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    from lablens.streaming.jobs import run_sec_main_peak

    paths = _stream_paths(spark, "sec_main_peak_stream", folder)
    return run_sec_main_peak(spark, location, paths, max_files_per_trigger)


def latest_results_stream(spark: SparkSession, location: str, folder: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    from lablens.streaming.jobs import run_latest_results

    paths = _stream_paths(spark, "latest_results_stream", folder)
    return run_latest_results(spark, location, paths, max_files_per_trigger)


def hourly_injection_counts_stream(spark: SparkSession, location: str, folder: str | None = None,
                                   max_files_per_trigger: int | None = None) -> DataFrame:
    from lablens.streaming.jobs import run_hourly_injection_counts

    paths = _stream_paths(spark, "hourly_injection_counts_stream", folder)
    return run_hourly_injection_counts(spark, location, paths, max_files_per_trigger)


def overdue_lots_stream(spark: SparkSession, location: str, folder: str | None = None, days: int = 30,
                        as_of: dt.datetime = dt.datetime(2026, 1, 1), max_files_per_trigger: int | None = None) -> DataFrame:
    from lablens.streaming.jobs import run_overdue_lots

    paths = _stream_paths(spark, "overdue_lots_stream", folder)
    return run_overdue_lots(spark, location, paths, days, as_of, max_files_per_trigger)


# --- stored reports kept current ------------------------------------------------

def qc_dashboard_upsert(spark: SparkSession, location: str, store: str | None = None,
                        mw_target: float = DEFAULT_MW_TARGET) -> DataFrame:
    """Merge the current QC dashboard into the stored one by source_batch_id.

    Batches that left the cohort (or whose newest lot was archived) lose
    their row; unchanged rows are not written again. Returns the stored table.
    """
    fresh = qc.qc_dashboard(tables_from(spark, location), mw_target, sort=False)
    return merge_report(fresh, store or scratch_path(spark, "qc_dashboard_store"), ["source_batch_id"])


def cdr_report_upsert(spark: SparkSession, location: str, store: str | None = None) -> DataFrame:
    """Merge the current CDR report (all active entities) into the stored one by entity id."""
    fresh = sequences.cdr_report(load(spark, location, "entity"), load(spark, location, "variable_chain"), None, sort=False)
    return merge_report(fresh, store or scratch_path(spark, "cdr_report_store"), ["entity_id"])


# --- developability ---------------------------------------------------------------

def lot_profile_with_harvest(spark: SparkSession, location: str, mw_target: float = DEFAULT_MW_TARGET) -> DataFrame:
    return qc.lot_profile_with_harvest(tables_from(spark, location), mw_target)


def lot_ac_sins(spark: SparkSession, location: str) -> DataFrame:
    return qc.lot_ac_sins(load(spark, location, "final_product"), load(spark, location, "ac_sins"))


def lot_results_long(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    """Write all assay results as one long table and return it.

    Without ``output`` it goes to a fresh folder under the shared checkpoint folder.
    """

    path = output or scratch_path(spark, "lot-results-long")
    developability.results_long(tables_from(spark, location)).write.parquet(path)
    return spark.read.parquet(path)


def developability_flags(spark: SparkSession, location: str) -> DataFrame:
    return developability.developability_flags(tables_from(spark, location))


def cdr_liability_scan(spark: SparkSession, location: str) -> DataFrame:
    return developability.cdr_liabilities(load(spark, location, "entity"), load(spark, location, "variable_chain"))


def lot_purity_drift(spark: SparkSession, location: str) -> DataFrame:
    return developability.purity_drift(load(spark, location, "hplc_peak"))


def assay_repeatability(spark: SparkSession, location: str) -> DataFrame:
    return developability.repeatability(spark, tables_from(spark, location))


# --- injections, lots and molecules compared --------------------------------------

def purity_vs_reference_standard(spark: SparkSession, location: str,
                                 reference: str = injections.REFERENCE_STANDARD) -> DataFrame:
    return injections.purity_vs_reference(load(spark, location, "hplc_peak"), reference)


def new_peaks_in_storage(spark: SparkSession, location: str, tolerance: float = injections.RETENTION_TOLERANCE) -> DataFrame:
    return injections.new_peaks(load(spark, location, "hplc_peak"), tolerance)


def purification_recovery(spark: SparkSession, location: str) -> DataFrame:
    return lots.purification_recovery(load(spark, location, "final_product"), load(spark, location, "product_results"))


def qc_summary_cube(spark: SparkSession, location: str) -> DataFrame:
    return lots.qc_summary_cube(tables_from(spark, location))


def assay_correlations(spark: SparkSession, location: str) -> DataFrame:
    return lots.assay_correlations(tables_from(spark, location))


def binder_target_conflicts(spark: SparkSession, location: str, max_edits: int = 2) -> DataFrame:
    return molecules.binder_target_conflicts(load(spark, location, "entity"), load(spark, location, "variable_chain"), max_edits)


def cdr_placement_audit(spark: SparkSession, location: str) -> DataFrame:
    return molecules.cdr_placement(load(spark, location, "variable_chain"))


def repeated_molecules(spark: SparkSession, location: str) -> DataFrame:
    return molecules.repeated_molecules(load(spark, location, "source_process"), load(spark, location, "expression_dna"))


def frequent_part_sets(spark: SparkSession, location: str) -> DataFrame:
    return molecules.frequent_part_sets(load(spark, location, "expression_dna"), load(spark, location, "dna_part"))


# --- lab operations and models --------------------------------------------------------

def purification_step_gain(spark: SparkSession, location: str) -> DataFrame:
    return operations.purification_step_gain(tables_from(spark, location))


def assay_turnaround(spark: SparkSession, location: str) -> DataFrame:
    return operations.assay_turnaround(tables_from(spark, location))


def peak_profile_anomalies(spark: SparkSession, location: str) -> DataFrame:
    return trends.peak_profile_anomalies(load(spark, location, "hplc_peak"))


def cdr_sequence_clustering(spark: SparkSession, location: str) -> DataFrame:
    """Iterative: rounds are checkpointed under the shared checkpoint folder."""
    return sequences.cdr3_families(load(spark, location, "entity"), load(spark, location, "variable_chain"))


def lot_qc_outcome_model(spark: SparkSession, location: str, threshold: float | None = None) -> DataFrame:
    """Held-out and training predictions of the lot SEC outcome model."""
    from lablens.plans import models

    return models.lot_qc_outcome_predictions(
        tables_from(spark, location), threshold if threshold is not None else models.DEFAULT_PURITY_THRESHOLD)


# --- reports stored for readers ------------------------------------------------

def _store_labelled(spark: SparkSession, report: DataFrame, name: str, columns: Mapping[str, str],
                    path: str | None) -> DataFrame:
    """Write a report under its display labels and return the stored table.

    ``path`` must not exist yet; without one the table gets a fresh folder
    below the shared checkpoint folder, which stays after the session.
    """
    path = path or scratch_path(spark, name)
    labels.with_labels(report, columns).write.parquet(path)
    return spark.read.parquet(path)


def qc_dashboard_table(spark: SparkSession, location: str, path: str | None = None,
                       mw_target: float = DEFAULT_MW_TARGET) -> DataFrame:
    """The QC dashboard stored as a table with the lab's display labels."""
    return _store_labelled(spark, qc_dashboard(spark, location, mw_target), "qc-dashboard",
                           labels.QC_DASHBOARD_LABELS, path)


def composition_report_table(spark: SparkSession, location: str, path: str | None = None,
                             mw_target: float = DEFAULT_MW_TARGET) -> DataFrame:
    """The composition report stored as a table with the lab's display labels."""
    return _store_labelled(spark, composition_report(spark, location, mw_target), "composition-report",
                           labels.COMPOSITION_LABELS, path)


def cdr_report_table(spark: SparkSession, location: str, path: str | None = None, ids: str | None = None) -> DataFrame:
    """The CDR report stored as a table with the lab's display labels."""
    return _store_labelled(spark, cdr_report(spark, location, ids), "cdr-report", labels.CDR_LABELS, path)
