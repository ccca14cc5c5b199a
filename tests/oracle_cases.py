"""Reports paired with their reference SQL, compared at sf0.01 and on odd rows."""

from lablens import reports as r
from lablens.plans import audits_sql as A
from lablens.plans import cohort_sql as CO
from lablens.plans import composition_sql as C
from lablens.plans import developability_sql as D
from lablens.plans import injections_sql as I
from lablens.plans import lots_sql as L
from lablens.plans import molecules_sql as M
from lablens.plans import operations_sql as OP
from lablens.plans import qc_sql as Q
from lablens.plans import sequences_sql as S

# (name, report function, reference SQL, column the result is sorted by)
CASES = [
    ("batch_cohort", r.batch_cohort, Q.BATCH_COHORT_SQL, None),
    ("process_cohort", r.process_cohort, C.PROCESS_COHORT_SQL, None),
    ("cohort_by_attribute", r.cohort_by_attribute, CO.COHORT_BY_ATTRIBUTE_SQL, None),
    ("cohort_by_names", r.cohort_by_names, CO.COHORT_BY_NAMES_SQL, None),
    ("cohort_recent_timestamp", r.cohort_recent_timestamp, CO.COHORT_RECENT_TIMESTAMP_SQL, None),
    ("cohort_recent_date", r.cohort_recent_date, CO.COHORT_RECENT_DATE_SQL, None),
    ("latest_lot", r.latest_lot, Q.LATEST_LOT_SQL, None),
    ("lot_yields", r.lot_yields, Q.LOT_YIELDS_SQL, None),
    ("lot_profile", r.lot_profile, Q.LOT_PROFILE_SQL, None),
    ("polyreactivity_panel", r.polyreactivity_panel, Q.POLYREACTIVITY_PANEL_SQL, None),
    ("one_result_per_lot", r.one_result_per_lot, Q.ONE_RESULT_PER_LOT_SQL, None),
    ("distinct_result_rows", r.distinct_result_rows, Q.DISTINCT_RESULT_ROWS_SQL, None),
    ("ce_main_peak", r.ce_main_peak, Q.CE_MAIN_PEAK_SQL, None),
    ("ce_main_peak_strict", r.ce_main_peak_strict, Q.CE_MAIN_PEAK_STRICT_SQL, None),
    ("ce_corrected_size", r.ce_corrected_size, Q.CE_CORRECTED_SIZE_SQL, None),
    ("sec_main_peak", r.sec_main_peak, Q.SEC_MAIN_PEAK_SQL, None),
    ("scx_main_peak", r.scx_main_peak, Q.SCX_MAIN_PEAK_SQL, None),
    ("hic_main_peak", r.hic_main_peak, Q.HIC_MAIN_PEAK_SQL, None),
    ("smac_main_peak", r.smac_main_peak, Q.SMAC_MAIN_PEAK_SQL, None),
    ("hplc_main_peak_wide", r.hplc_main_peak_wide, Q.HPLC_MAIN_PEAK_WIDE_SQL, None),
    ("max_percent_area_per_sample", r.max_percent_area_per_sample, Q.MAX_PERCENT_AREA_PER_SAMPLE_SQL, None),
    ("best_peaks_with_ties", r.best_peaks_with_ties, Q.BEST_PEAKS_WITH_TIES_SQL, None),
    ("cohort_hplc_peaks", r.cohort_hplc_peaks, Q.COHORT_HPLC_PEAKS_SQL, None),
    ("parent_lookup", r.parent_lookup, Q.PARENT_LOOKUP_SQL, None),
    ("product_result_pairing", r.product_result_pairing, Q.PRODUCT_RESULT_PAIRING_SQL, None),
    ("parent_assay_panel", r.parent_assay_panel, Q.PARENT_ASSAY_PANEL_SQL, None),
    ("qc_dashboard", r.qc_dashboard, Q.QC_DASHBOARD_SQL, "source_batch_name"),
    ("qc_dashboard_with_parent_panels", r.qc_dashboard_with_parent_panels,
     Q.QC_DASHBOARD_WITH_PARENT_PANELS_SQL, None),
    ("assay_coverage_by_batch", r.assay_coverage_by_batch, Q.ASSAY_COVERAGE_BY_BATCH_SQL, None),
    ("sec_purity_by_format", r.sec_purity_by_format, Q.SEC_PURITY_BY_FORMAT_SQL, None),
    ("yield_by_expression_system", r.yield_by_expression_system, Q.YIELD_BY_EXPRESSION_SYSTEM_SQL, None),
    ("purification_step_gain", r.purification_step_gain, OP.PURIFICATION_STEP_GAIN_SQL, None),
    ("entity_chains", r.entity_chains, S.ENTITY_CHAINS_SQL, None),
    ("cdr_report", r.cdr_report, S.CDR_REPORT_SQL, "entity_id"),
    ("entity_registry_number", r.entity_registry_number, S.ENTITY_REGISTRY_NUMBER_SQL, None),
    ("common_light_chain_usage", r.common_light_chain_usage, S.COMMON_LIGHT_CHAIN_USAGE_SQL, None),
    ("cdr3_shared_sequences", r.cdr3_shared_sequences, S.CDR3_SHARED_SEQUENCES_SQL, None),
    ("cdr3_near_duplicates", r.cdr3_near_duplicates, S.CDR3_NEAR_DUPLICATES_SQL, None),
    ("binder_families", r.binder_families, S.BINDER_FAMILIES_SQL, None),
    ("lot_lineage_root", r.lot_lineage_root, S.LOT_LINEAGE_ROOT_SQL, None),
    ("parse_id_lists", r.parse_id_lists, C.PARSE_ID_LISTS_SQL, None),
    ("process_components", r.process_components, C.PROCESS_COMPONENTS_SQL, None),
    ("fc1_slot", r.fc1_slot, C.FC1_SLOT_SQL, None),
    ("fc3_slot", r.fc3_slot, C.FC3_SLOT_SQL, None),
    ("fab_m_slot", r.fab_m_slot, C.FAB_M_SLOT_SQL, None),
    ("fab_b_slot", r.fab_b_slot, C.FAB_B_SLOT_SQL, None),
    ("fab_a_slot", r.fab_a_slot, C.FAB_A_SLOT_SQL, None),
    ("fab_t_slot", r.fab_t_slot, C.FAB_T_SLOT_SQL, None),
    ("linker_sequences", r.linker_sequences, C.LINKER_SEQUENCES_SQL, None),
    ("composition_report", r.composition_report, C.COMPOSITION_REPORT_SQL, "process"),
    ("entity_process_usage", r.entity_process_usage, C.ENTITY_PROCESS_USAGE_SQL, None),
    ("bispecific_pair_inventory", r.bispecific_pair_inventory, C.BISPECIFIC_PAIR_INVENTORY_SQL, None),
    ("membership_join_inner", r.membership_join_inner, C.MEMBERSHIP_JOIN_INNER_SQL, None),
    ("membership_join_left", r.membership_join_left, C.MEMBERSHIP_JOIN_LEFT_SQL, None),
    ("allow_list_join", r.allow_list_join, C.ALLOW_LIST_JOIN_SQL, None),
    ("orphan_results_audit", r.orphan_results_audit, A.ORPHAN_RESULTS_AUDIT_SQL, None),
    ("dangling_link_audit", r.dangling_link_audit, A.DANGLING_LINK_AUDIT_SQL, None),
    ("sample_monthly_sec_trend", r.sample_monthly_sec_trend, A.SAMPLE_MONTHLY_SEC_TREND_SQL, None),
    ("reference_standard_control_limits", r.reference_standard_control_limits,
     A.REFERENCE_STANDARD_CONTROL_LIMITS_SQL, None),
    ("lot_profile_with_harvest", r.lot_profile_with_harvest, Q.LOT_PROFILE_WITH_HARVEST_SQL, None),
    ("lot_ac_sins", r.lot_ac_sins, Q.LOT_AC_SINS_SQL, None),
    ("lot_results_long", r.lot_results_long, D.LOT_RESULTS_LONG_SQL, None),
    ("developability_flags", r.developability_flags, D.DEVELOPABILITY_FLAGS_SQL, None),
    ("cdr_liability_scan", r.cdr_liability_scan, D.CDR_LIABILITY_SCAN_SQL, None),
    ("lot_purity_drift", r.lot_purity_drift, D.LOT_PURITY_DRIFT_SQL, None),
    ("assay_repeatability", r.assay_repeatability, D.ASSAY_REPEATABILITY_SQL, None),
    ("purity_vs_reference_standard", r.purity_vs_reference_standard, I.PURITY_VS_REFERENCE_SQL, None),
    ("new_peaks_in_storage", r.new_peaks_in_storage, I.NEW_PEAKS_SQL, None),
    ("purification_recovery", r.purification_recovery, L.PURIFICATION_RECOVERY_SQL, None),
    ("assay_correlations", r.assay_correlations, L.ASSAY_CORRELATIONS_SQL, None),
    ("repeated_molecules", r.repeated_molecules, M.REPEATED_MOLECULES_SQL, None),
    ("frequent_part_sets", r.frequent_part_sets, M.FREQUENT_PART_SETS_SQL, None),
    ("binder_target_conflicts", r.binder_target_conflicts, M.BINDER_TARGET_CONFLICTS_SQL, None),
    ("cdr_placement_audit", r.cdr_placement_audit, M.CDR_PLACEMENT_SQL, None),
    ("heavy_hitter_samples", r.heavy_hitter_samples, A.HEAVY_HITTER_SAMPLES_SQL, None),
]
