"""Display labels of the three reports, applied as the last step.

Reports are computed with snake_case column names (no quoting needed in
expressions or SQL) and renamed for presentation only when written for
people. Each report's labels are listed in its column order.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# QC dashboard: batch, product, stability, CE, HPLC, polyreactivity and parent SEC columns.
QC_DASHBOARD_LABELS = {
    "source_batch_id": "Source Batch ID",
    "source_batch_name": "Source Batch Name",
    "source_batch_date": "source_batch_date",
    "project": "Project",
    "dna_ratio": "DNA ratio",
    "cell": "Cell",
    "afuco": "Afuco",
    "vol": "Vol",
    "format": "Format",
    "pi": "PI",
    "mw": "MW",
    "ext_coeff": "Ext. Coeff",
    "final_product_id": "Final Product ID",
    "parent_product_id": "Parent Product ID",
    "exp_ug_ml": "Exp. ug/mL",
    "yield_off_capture": "Yield off Capture",
    "final_yield_mg": "Final Yield mg",
    "conc_mg_ml": "Conc. mg/mL",
    "tm": "Tm",
    "z_ave_diameter": "z-ave diameter",
    "pdi": "PDI",
    "tagg_266": "Tagg 266",
    "tagg_473": "Tagg 473",
    "corrected_ce_kda": "Corrected CE kDa",
    "ce_purity": "CE Purity",
    "ce_kda": "CE kDa",
    "sec_purity": "SEC %Purity",
    "sec_rt_min": "SEC RT (min)",
    "sec_height": "SEC Height",
    "sec_area": "SEC Area",
    "scx_purity": "SCX %Purity",
    "scx_rt_min": "SCX RT (min)",
    "scx_height": "SCX Height",
    "scx_area": "SCX Area",
    "hic_purity": "HIC %Purity",
    "hic_rt_min": "HIC RT (min)",
    "hic_height": "HIC Height",
    "hic_area": "HIC Area",
    "smac_purity": "SMAC %Purity",
    "smac_rt_min": "SMAC RT (min)",
    "smac_height": "SMAC Height",
    "smac_area": "SMAC Area",
    "polyins_pct_pos": "PolyIns %Pos",
    "polyins_od": "PolyIns OD",
    "polyins_cv": "PolyIns CV",
    "polyins_exp_id": "PolyINS Exp ID",
    "polydna_pct_pos": "PolyDNA %Pos",
    "polydna_od": "PolyDNA OD",
    "polydna_cv": "PolyDNA CV",
    "acsins_avg_nm": "AC-SINS Average nm",
    "acsins_shift_pbs": "AC-SINS nm ShiftPBSc",
    "acsins_pct_pos": "AC-SINS %PosControl",
    "pacsins_avg_nm": "pAC-SINS Average nm",
    "pacsins_shift_pbs": "pAC-SINS nm ShiftPBSc",
    "pacsins_pct_pos": "pAC-SINS %PosControl",
    "psec_purity": "pSEC %Purity",
    "psec_rt_min": "pSEC RT (min)",
    "psec_height": "pSEC Height",
    "psec_area": "pSEC Area",
    "sec_experiment_id": "SEC Experiment ID",
    # Appended when all parent panels are requested.
    "pscx_purity": "pSCX %Purity",
    "pscx_rt_min": "pSCX RT (min)",
    "pscx_height": "pSCX Height",
    "pscx_area": "pSCX Area",
    "phic_purity": "pHIC %Purity",
    "phic_rt_min": "pHIC RT (min)",
    "phic_height": "pHIC Height",
    "phic_area": "pHIC Area",
    "psmac_purity": "pSMAC %Purity",
    "psmac_rt_min": "pSMAC RT (min)",
    "psmac_height": "pSMAC Height",
    "psmac_area": "pSMAC Area",
    "pce_purity": "pCE Purity",
    "pce_kda": "pCE kDa",
    "ppolyins_pct_pos": "pPolyIns %Pos",
    "ppolyins_od": "pPolyIns OD",
    "ppolydna_pct_pos": "pPolyDNA %Pos",
    "ppolydna_od": "pPolyDNA OD",
}

# Composition report: the process, then the binder and entity number of each Fab arm.
COMPOSITION_LABELS = {
    "id": "id",
    "process": "process",
    "spentity": "spentity",
    "format": "format",
    "process_registered_at": "process_registered_at",
    "m_entity_id": "MentityID",
    "b_entity_id": "BentityID",
    "a_entity_id": "AentityID",
    "t_entity_id": "TentityID",
    "m_entity_number": "M Entity Number",
    "b_entity_number": "B Entity Number",
    "a_entity_number": "A Entity Number",
    "t_entity_number": "T Entity Number",
}

# CDR report: the binder, its six CDRs and their concatenations.
CDR_LABELS = {
    "entity_id": "Entity ID",
    "vh_cdr1": "VH CDR1",
    "vh_cdr2": "VH CDR2",
    "vh_cdr3": "VH CDR3",
    "vl_cdr1": "VL CDR1",
    "vl_cdr2": "VL CDR2",
    "vl_cdr3": "VL CDR3",
    "vh_cdrs": "VH CDRs Concatenated",
    "vl_cdrs": "VL CDRs Concatenated",
    "vhvl_cdrs": "VHVL CDRs Concatenated",
}


def with_labels(df: DataFrame, labels: Mapping[str, str]) -> DataFrame:
    """Rename columns to their display labels; columns without one keep their name."""
    return df.select(*[F.col(c).alias(labels.get(c, c)) for c in df.columns])
