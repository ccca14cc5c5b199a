"""Declared schemas of the raw lab exports.

Every table is read with its schema stated up front: no inference, no
surprise types, and a missing column fails the read instead of yielding a
silent NULL column. Timestamps carry no zone in the exports, so they are
``timestamp_ntz``. JSON link lists arrive as text and are parsed on demand
(see ``lablens.sources.id_lists``).
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, D, I, B, TS, DT = StringType(), DoubleType(), IntegerType(), BooleanType(), TimestampNTZType(), DateType()

SCHEMAS: dict[str, StructType] = {
    # QC side: batches, their lots and the lots' assay results.
    "source_batch": _schema(
        ("id", S), ("name", S), ("created_at", TS), ("source_batch_date", DT), ("project", S),
        ("source_batch_ratio_chain_1234", S), ("expression_system", S), ("afucosylated", B),
        ("volume_ml", D), ("format", S), ("final_protein_complex_pi_computed", D),
        ("final_protein_complex_mw_computed", D), ("final_protein_complex_ext_coeff_computed", D),
    ),
    "final_product": _schema(
        ("id", S), ("source_batch_id", S), ("parent_product_id", S), ("created_at", TS),
        ("format", S), ("archived", B),
    ),
    "product_results": _schema(
        ("final_product_id", S), ("expression_yield_ugml", D), ("total_protein_quantity_mg", D),
        ("corrected_concentration_mgml", D), ("created_at", TS),
    ),
    "stability": _schema(
        ("sample_id", S), ("tm1_c", D), ("z_ave_dia_nm", D), ("pdi", D), ("tagg_266_c", D),
        ("tagg_473_c", D), ("created_at", TS),
    ),
    "polyreactivity": _schema(
        ("final_product_id", S), ("insulin_positive_control", D), ("insulin_average_od", D),
        ("insulin_cv", D), ("dna_positive_control", D), ("dna_average_od", D), ("dna_cv", D),
        ("entry_id", S), ("created_at", TS),
    ),
    "ce_peak": _schema(
        ("sample", S), ("gel_types", S), ("purity", D), ("size_kda", D), ("entry_id", S),
        ("created_at", TS),
    ),
    "hplc_peak": _schema(
        ("sample", S), ("assay_type", S), ("peak_number", I), ("percent_area", D),
        ("retention_time", D), ("height", D), ("area", D), ("entry_id", S), ("acquired_at", TS),
    ),
    # Composition side: processes, expression DNA, parts, binders and chains.
    "source_process": _schema(
        ("id", S), ("name", S), ("entity", S), ("format", S), ("created_at", TS),
        ("final_protein_complex_mw_computed", D), ("volume_ml", D), ("expression_dnas", S),
    ),
    "expression_dna": _schema(
        ("id", S), ("variable_chain_dna_subsequences", S), ("part_subsequences", S),
        ("expressed_protein_mw_computed", D), ("entity", S), ("created_at", TS),
    ),
    "dna_part": _schema(
        ("id", S), ("registry_id", S), ("descriptive_name", S), ("part_type", S), ("amino_acids", S),
    ),
    "entity": _schema(
        ("id", S), ("registry_id", S), ("vh", S), ("vl", S), ("entity_number", I),
        ("bispecific_target_descriptive_naming", S), ("archived", B),
    ),
    "variable_chain": _schema(
        ("id", S), ("name", S), ("cdr1", S), ("cdr2", S), ("cdr3", S), ("amino_acids", S),
        ("archived", B),
    ),
}

# Optional exports: read only by reports that ask for them.
OPTIONAL_SCHEMAS: dict[str, StructType] = {
    # AC-SINS self-association: peak wavelength, shift against the PBS control, percent of positive control.
    "ac_sins": _schema(
        ("final_product_id", S), ("average_max_nm_od", D), ("wavelength_shift_relative_to_pbs_control", D),
        ("positive_control", D), ("entry_id", S), ("created_at", TS),
    ),
    # Harvests of a batch's supernatant, LC-MS comments on lots, and notebook entries (experiments).
    "cell_results": _schema(
        ("source_batch_id", S), ("actual_supernatant_harvest_date", DT), ("source_batch_scientist", S),
    ),
    "lc_ms": _schema(("sample_id", S), ("comment", S)),
    "entry": _schema(("id", S), ("display_id", S)),
}
SCHEMAS.update(OPTIONAL_SCHEMAS)

# The column that names a row (or the lot a result belongs to) in each table.
# A NULL there makes the row unusable for every report.
ROW_KEY: dict[str, str] = {
    "source_batch": "id",
    "final_product": "id",
    "product_results": "final_product_id",
    "stability": "sample_id",
    "polyreactivity": "final_product_id",
    "ce_peak": "sample",
    "hplc_peak": "sample",
    "source_process": "id",
    "expression_dna": "id",
    "dna_part": "id",
    "entity": "id",
    "variable_chain": "id",
}

# JSON text columns that must hold an array of id strings when not NULL.
ID_LIST_COLUMNS: dict[str, tuple[str, ...]] = {
    "source_process": ("entity", "expression_dnas"),
    "expression_dna": ("variable_chain_dna_subsequences", "part_subsequences"),
}

QC_TABLES = (
    "source_batch", "final_product", "product_results", "stability", "polyreactivity",
    "ce_peak", "hplc_peak",
)
COMPOSITION_TABLES = ("source_process", "expression_dna", "dna_part", "entity", "variable_chain")
LAB_TABLES = QC_TABLES + COMPOSITION_TABLES
