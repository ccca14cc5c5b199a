"""Reference SQL (DuckDB dialect) for the QC queries, used as test oracles.

Each constant states what a QC query returns, written independently of the
DataFrame plans in ``lablens.plans.qc``, over views named after the raw
tables. Where the plans choose one row among equals, the SQL makes the same
documented choice (newest result, then the largest values in column order),
so the two can be compared row for row. The MW target is 150000.
"""

# Batches within 150000 +- 25000 (ends included) that are not plate runs.
_COHORT = """
cohort AS (
  SELECT * FROM source_batch
  WHERE final_protein_complex_mw_computed BETWEEN 125000 AND 175000
    AND volume_ml NOT IN (96, 192)
)"""

# Newest lot per cohort batch (NULL time counts as newest, then greatest id).
_LATEST = _COHORT + """,
ranked_lots AS (
  SELECT fp.source_batch_id, fp.id AS final_product_id, fp.parent_product_id, fp.created_at,
         coalesce(fp.archived = false, false) AS curated,
         row_number() OVER (PARTITION BY fp.source_batch_id
                            ORDER BY fp.created_at DESC NULLS FIRST, fp.id DESC) AS rn
  FROM final_product fp JOIN cohort c ON fp.source_batch_id = c.id
),
latest AS (SELECT * FROM ranked_lots WHERE rn = 1)"""

# Curated lots with their resolved parent.
_LOTS = _LATEST + """,
curated AS (SELECT * FROM final_product WHERE archived = false),
lots AS (
  SELECT l.source_batch_id, l.final_product_id, l.parent_product_id AS parent_link,
         p.id AS parent_product_id, own.format AS lot_format
  FROM latest l
  JOIN curated own ON own.id = l.final_product_id
  LEFT JOIN curated p ON p.id = l.parent_product_id
  WHERE l.curated
)"""

_ONE_RESULT = """
one_result AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY final_product_id ORDER BY created_at DESC NULLS LAST,
      expression_yield_ugml DESC NULLS LAST, total_protein_quantity_mg DESC NULLS LAST,
      corrected_concentration_mgml DESC NULLS LAST) AS rn
    FROM product_results) WHERE rn = 1
)"""

_YIELDS = _LOTS + "," + _ONE_RESULT + """,
yields AS (
  SELECT l.*, coalesce(o.expression_yield_ugml, po.expression_yield_ugml) AS exp_ug_ml,
         CASE WHEN l.parent_link IS NULL THEN o.total_protein_quantity_mg
              ELSE po.total_protein_quantity_mg END AS yield_off_capture,
         o.total_protein_quantity_mg AS final_yield_mg,
         o.corrected_concentration_mgml AS conc_mg_ml
  FROM lots l
  LEFT JOIN one_result o ON o.final_product_id = l.final_product_id
  LEFT JOIN one_result po ON po.final_product_id = l.parent_product_id
)"""

_ONE_STABILITY = """
one_stability AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY sample_id ORDER BY created_at DESC NULLS LAST,
      tm1_c DESC NULLS LAST, z_ave_dia_nm DESC NULLS LAST, pdi DESC NULLS LAST,
      tagg_266_c DESC NULLS LAST, tagg_473_c DESC NULLS LAST) AS rn
    FROM stability) WHERE rn = 1
)"""

_ONE_POLY = """
one_poly AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY final_product_id ORDER BY created_at DESC NULLS LAST,
      insulin_positive_control DESC NULLS LAST, insulin_average_od DESC NULLS LAST,
      insulin_cv DESC NULLS LAST, dna_positive_control DESC NULLS LAST,
      dna_average_od DESC NULLS LAST, dna_cv DESC NULLS LAST, entry_id DESC NULLS LAST) AS rn
    FROM polyreactivity) WHERE rn = 1
)"""

# Main HPLC peak per (sample, exact assay): largest area, then largest rt,
# height, area and entry id.
_MAIN_PEAKS = """
main_peaks AS (
  SELECT sample, assay_type, percent_area AS purity, retention_time AS rt_min, height, area, entry_id
  FROM (
    SELECT *, row_number() OVER (PARTITION BY sample, assay_type ORDER BY percent_area DESC,
      retention_time DESC NULLS LAST, height DESC NULLS LAST, area DESC NULLS LAST,
      entry_id DESC NULLS LAST) AS rn
    FROM hplc_peak
    WHERE assay_type IN ('SEC', 'SCX', 'HIC', 'SMAC') AND percent_area IS NOT NULL)
  WHERE rn = 1
)"""

# CE: top non-reduced purity; size = largest size among rows (any gel) at it.
_CE_TOP = """
ce_max AS (
  SELECT sample, max(purity) AS ce_purity FROM ce_peak
  WHERE gel_types = 'CE NR' AND purity IS NOT NULL GROUP BY sample
),
ce_top AS (
  SELECT m.sample, m.ce_purity, max(c.size_kda) AS ce_kda
  FROM ce_max m JOIN ce_peak c ON c.sample = m.sample AND c.purity = m.ce_purity
  GROUP BY m.sample, m.ce_purity
)"""

_CE_TOP_STRICT = """
ce_max AS (
  SELECT sample, max(purity) AS ce_purity FROM ce_peak
  WHERE gel_types = 'CE NR' AND purity IS NOT NULL GROUP BY sample
),
ce_top AS (
  SELECT m.sample, m.ce_purity, max(c.size_kda) AS ce_kda
  FROM ce_max m JOIN ce_peak c ON c.sample = m.sample AND c.purity = m.ce_purity
  WHERE c.gel_types = 'CE NR'
  GROUP BY m.sample, m.ce_purity
)"""


def _corrected(size: str, fmt: str) -> str:
    return (f"CAST(round(CAST({size} / CASE WHEN {fmt} = 'format 1' THEN 1.17::DOUBLE "
            f"WHEN {fmt} IN ('format 2', 'format 3') THEN 1.27::DOUBLE ELSE 1.0::DOUBLE END "
            f"AS DECIMAL(28,10)), 2) AS DECIMAL(28,2))")


BATCH_COHORT_SQL = "WITH" + _COHORT + """
SELECT id, name, final_protein_complex_mw_computed, volume_ml, format, project FROM cohort
"""

LATEST_LOT_SQL = "WITH" + _LATEST + """
SELECT source_batch_id, final_product_id, parent_product_id, created_at, curated FROM latest
"""

LOT_YIELDS_SQL = "WITH" + _YIELDS + """
SELECT final_product_id, parent_product_id, exp_ug_ml, yield_off_capture, final_yield_mg, conc_mg_ml
FROM yields
"""

LOT_PROFILE_SQL = "WITH" + _YIELDS + "," + _ONE_STABILITY + """
SELECT y.source_batch_id, b.name AS source_batch_name, b.project, b.format, b.volume_ml AS vol,
       b.final_protein_complex_mw_computed AS mw, y.final_product_id, y.parent_product_id,
       y.exp_ug_ml, y.yield_off_capture, y.final_yield_mg, y.conc_mg_ml,
       s.tm1_c AS tm, s.z_ave_dia_nm AS z_ave_diameter, s.pdi, s.tagg_266_c AS tagg_266,
       s.tagg_473_c AS tagg_473
FROM yields y JOIN cohort b ON b.id = y.source_batch_id
LEFT JOIN one_stability s ON s.sample_id = y.final_product_id
"""

POLYREACTIVITY_PANEL_SQL = "WITH" + _ONE_POLY + """
SELECT final_product_id, insulin_positive_control AS polyins_pct_pos, insulin_average_od AS polyins_od,
       insulin_cv AS polyins_cv, entry_id AS polyins_exp_id, dna_positive_control AS polydna_pct_pos,
       dna_average_od AS polydna_od, dna_cv AS polydna_cv
FROM one_poly
"""

ONE_RESULT_PER_LOT_SQL = "WITH" + _ONE_STABILITY + """
SELECT sample_id, tm1_c, z_ave_dia_nm, pdi, tagg_266_c, tagg_473_c, created_at FROM one_stability
"""

CE_MAIN_PEAK_SQL = "WITH" + _CE_TOP + """,
fmt AS (SELECT id, format FROM final_product WHERE archived = false)
SELECT t.sample, t.ce_purity, t.ce_kda, """ + _corrected("t.ce_kda", "f.format") + """ AS corrected_ce_kda
FROM ce_top t LEFT JOIN fmt f ON f.id = t.sample
"""

CE_MAIN_PEAK_STRICT_SQL = "WITH" + _CE_TOP_STRICT + """,
fmt AS (SELECT id, format FROM final_product WHERE archived = false)
SELECT t.sample, t.ce_purity, t.ce_kda, """ + _corrected("t.ce_kda", "f.format") + """ AS corrected_ce_kda
FROM ce_top t LEFT JOIN fmt f ON f.id = t.sample
"""

CE_CORRECTED_SIZE_SQL = """
SELECT c.sample, c.gel_types, c.purity, c.size_kda, f.format,
       """ + _corrected("c.size_kda", "f.format") + """ AS corrected_kda
FROM ce_peak c JOIN final_product f ON f.id = c.sample AND f.archived = false
"""


def _main_peak_sql(assay: str) -> str:
    return "WITH" + _MAIN_PEAKS + f"""
SELECT sample, purity, rt_min, height, area, entry_id FROM main_peaks WHERE assay_type = '{assay}'
"""


SEC_MAIN_PEAK_SQL = _main_peak_sql("SEC")
SCX_MAIN_PEAK_SQL = _main_peak_sql("SCX")
HIC_MAIN_PEAK_SQL = _main_peak_sql("HIC")
SMAC_MAIN_PEAK_SQL = _main_peak_sql("SMAC")


def _wide(prefix: str, metrics: list[str], source: str = "main_peaks", key: str = "sample") -> str:
    cols = []
    for assay in ("SEC", "SCX", "HIC", "SMAC"):
        a = assay.lower()
        for m in metrics:
            cols.append(f"max(CASE WHEN assay_type = '{assay}' THEN {m} END) AS {prefix}{a}_{m}")
    return f"SELECT {key}, " + ", ".join(cols) + f" FROM {source} GROUP BY {key}"


HPLC_MAIN_PEAK_WIDE_SQL = "WITH" + _MAIN_PEAKS + "\n" + _wide("", ["purity", "rt_min", "height", "area"])

MAX_PERCENT_AREA_PER_SAMPLE_SQL = """
SELECT sample, assay_type, max(percent_area) AS max_percent_area, count(*) AS peaks
FROM hplc_peak GROUP BY sample, assay_type
"""

BEST_PEAKS_WITH_TIES_SQL = """
SELECT h.sample, h.peak_number, h.percent_area, h.retention_time, h.height, h.area, h.entry_id, h.acquired_at
FROM hplc_peak h
WHERE h.assay_type = 'SEC'
  AND h.percent_area = (SELECT max(x.percent_area) FROM hplc_peak x
                        WHERE x.sample = h.sample AND x.assay_type = 'SEC')
"""

DISTINCT_RESULT_ROWS_SQL = """
SELECT DISTINCT final_product_id, expression_yield_ugml, total_protein_quantity_mg,
       corrected_concentration_mgml, created_at
FROM product_results
"""

PARENT_LOOKUP_SQL = """
WITH curated AS (SELECT * FROM final_product WHERE archived = false)
SELECT c.id, c.parent_product_id, p.id AS parent_found_id, p.created_at AS parent_created_at,
       CASE WHEN c.parent_product_id IS NULL THEN 'none' WHEN p.id IS NOT NULL THEN 'found'
            ELSE 'unresolved' END AS link_state
FROM curated c LEFT JOIN curated p ON p.id = c.parent_product_id
"""

PRODUCT_RESULT_PAIRING_SQL = """
WITH curated AS (SELECT id FROM final_product WHERE archived = false)
SELECT c.id AS final_product_id, r.final_product_id AS result_product_id,
       r.insulin_average_od, r.dna_average_od
FROM curated c FULL OUTER JOIN polyreactivity r ON r.final_product_id = c.id
"""

COHORT_HPLC_PEAKS_SQL = "WITH" + _LOTS + """,
samples AS (SELECT final_product_id AS s FROM lots
            UNION SELECT parent_product_id FROM lots WHERE parent_product_id IS NOT NULL)
SELECT h.* FROM hplc_peak h WHERE h.sample IN (SELECT s FROM samples)
"""

_PARENT_PANELS = "," + _MAIN_PEAKS + "," + _CE_TOP + "," + _ONE_POLY + """,
wide AS (""" + _wide("", ["purity", "rt_min", "height", "area", "entry_id"]) + """),
parent_panel AS (
  SELECT l.final_product_id, l.parent_product_id,
         ce.ce_purity AS pce_purity, ce.ce_kda AS pce_kda,
         w.sec_purity AS psec_purity, w.sec_rt_min AS psec_rt_min, w.sec_height AS psec_height,
         w.sec_area AS psec_area, w.sec_entry_id AS psec_experiment_id,
         w.scx_purity AS pscx_purity, w.scx_rt_min AS pscx_rt_min, w.scx_height AS pscx_height,
         w.scx_area AS pscx_area,
         w.hic_purity AS phic_purity, w.hic_rt_min AS phic_rt_min, w.hic_height AS phic_height,
         w.hic_area AS phic_area,
         w.smac_purity AS psmac_purity, w.smac_rt_min AS psmac_rt_min, w.smac_height AS psmac_height,
         w.smac_area AS psmac_area,
         p.insulin_positive_control AS ppolyins_pct_pos, p.insulin_average_od AS ppolyins_od,
         p.dna_positive_control AS ppolydna_pct_pos, p.dna_average_od AS ppolydna_od
  FROM lots l
  LEFT JOIN ce_top ce ON ce.sample = l.parent_product_id
  LEFT JOIN wide w ON w.sample = l.parent_product_id
  LEFT JOIN one_poly p ON p.final_product_id = l.parent_product_id
)"""

PARENT_ASSAY_PANEL_SQL = "WITH" + _LOTS + _PARENT_PANELS + """
SELECT * FROM parent_panel
"""

_DASHBOARD = "WITH" + _YIELDS + "," + _ONE_STABILITY + _PARENT_PANELS + """,
dashboard AS (
  SELECT y.source_batch_id, b.name AS source_batch_name, b.source_batch_date, b.project,
         b.source_batch_ratio_chain_1234 AS dna_ratio, b.expression_system AS cell,
         b.afucosylated AS afuco, b.volume_ml AS vol, b.format,
         b.final_protein_complex_pi_computed AS pi, b.final_protein_complex_mw_computed AS mw,
         b.final_protein_complex_ext_coeff_computed AS ext_coeff,
         y.final_product_id, y.parent_product_id, y.exp_ug_ml, y.yield_off_capture,
         y.final_yield_mg, y.conc_mg_ml,
         s.tm1_c AS tm, s.z_ave_dia_nm AS z_ave_diameter, s.pdi, s.tagg_266_c AS tagg_266,
         s.tagg_473_c AS tagg_473,
         """ + _corrected("ce.ce_kda", "y.lot_format") + """ AS corrected_ce_kda,
         ce.ce_purity, ce.ce_kda,
         w.sec_purity, w.sec_rt_min, w.sec_height, w.sec_area,
         w.scx_purity, w.scx_rt_min, w.scx_height, w.scx_area,
         w.hic_purity, w.hic_rt_min, w.hic_height, w.hic_area,
         w.smac_purity, w.smac_rt_min, w.smac_height, w.smac_area,
         p.insulin_positive_control AS polyins_pct_pos, p.insulin_average_od AS polyins_od,
         p.insulin_cv AS polyins_cv, p.entry_id AS polyins_exp_id,
         p.dna_positive_control AS polydna_pct_pos, p.dna_average_od AS polydna_od,
         p.dna_cv AS polydna_cv,
         pp.psec_purity, pp.psec_rt_min, pp.psec_height, pp.psec_area,
         pp.psec_experiment_id AS sec_experiment_id,
         pp.pscx_purity, pp.phic_purity, pp.psmac_purity, pp.pce_purity, pp.pce_kda,
         pp.ppolyins_pct_pos, pp.ppolyins_od, pp.ppolydna_pct_pos, pp.ppolydna_od
  FROM yields y
  JOIN cohort b ON b.id = y.source_batch_id
  LEFT JOIN one_stability s ON s.sample_id = y.final_product_id
  LEFT JOIN ce_top ce ON ce.sample = y.final_product_id
  LEFT JOIN wide w ON w.sample = y.final_product_id
  LEFT JOIN one_poly p ON p.final_product_id = y.final_product_id
  LEFT JOIN parent_panel pp ON pp.final_product_id = y.final_product_id
)"""

QC_DASHBOARD_SQL = _DASHBOARD + """
SELECT source_batch_id, source_batch_name, source_batch_date, project, dna_ratio, cell, afuco, vol,
       format, pi, mw, ext_coeff, final_product_id, parent_product_id, exp_ug_ml, yield_off_capture,
       final_yield_mg, conc_mg_ml, tm, z_ave_diameter, pdi, tagg_266, tagg_473, corrected_ce_kda,
       ce_purity, ce_kda, sec_purity, sec_rt_min, sec_height, sec_area, scx_purity, scx_rt_min,
       scx_height, scx_area, hic_purity, hic_rt_min, hic_height, hic_area, smac_purity, smac_rt_min,
       smac_height, smac_area, polyins_pct_pos, polyins_od, polyins_cv, polyins_exp_id,
       polydna_pct_pos, polydna_od, polydna_cv, psec_purity, psec_rt_min, psec_height, psec_area,
       sec_experiment_id
FROM dashboard ORDER BY source_batch_name ASC NULLS LAST
"""

QC_DASHBOARD_WITH_PARENT_PANELS_SQL = _DASHBOARD + """
SELECT source_batch_id, final_product_id, parent_product_id, sec_purity, psec_purity, pscx_purity,
       phic_purity, psmac_purity, pce_purity, pce_kda, ppolyins_pct_pos, ppolyins_od,
       ppolydna_pct_pos, ppolydna_od
FROM dashboard ORDER BY source_batch_name ASC NULLS LAST
"""

ASSAY_COVERAGE_BY_BATCH_SQL = "WITH" + _LOTS + "," + _MAIN_PEAKS + """,
flags AS (
  SELECT l.source_batch_id, l.final_product_id,
    EXISTS (SELECT 1 FROM product_results r WHERE r.final_product_id = l.final_product_id) AS has_results,
    EXISTS (SELECT 1 FROM stability s WHERE s.sample_id = l.final_product_id) AS has_stability,
    EXISTS (SELECT 1 FROM polyreactivity p WHERE p.final_product_id = l.final_product_id) AS has_polyreactivity,
    EXISTS (SELECT 1 FROM ce_peak c WHERE c.sample = l.final_product_id AND c.gel_types = 'CE NR'
            AND c.purity IS NOT NULL) AS has_ce,
    EXISTS (SELECT 1 FROM main_peaks m WHERE m.sample = l.final_product_id AND m.assay_type = 'SEC') AS has_sec,
    EXISTS (SELECT 1 FROM main_peaks m WHERE m.sample = l.final_product_id AND m.assay_type = 'SCX') AS has_scx,
    EXISTS (SELECT 1 FROM main_peaks m WHERE m.sample = l.final_product_id AND m.assay_type = 'HIC') AS has_hic,
    EXISTS (SELECT 1 FROM main_peaks m WHERE m.sample = l.final_product_id AND m.assay_type = 'SMAC') AS has_smac
  FROM lots l
)
SELECT *, CAST(has_results::INT + has_stability::INT + has_polyreactivity::INT + has_ce::INT
          + has_sec::INT + has_scx::INT + has_hic::INT + has_smac::INT AS INTEGER) AS panels
FROM flags
"""

SEC_PURITY_BY_FORMAT_SQL = "WITH" + _LOTS + "," + _MAIN_PEAKS + """
SELECT b.format, count(*) AS lots, avg(m.purity) AS mean_purity, min(m.purity) AS min_purity,
       max(m.purity) AS max_purity
FROM lots l
JOIN main_peaks m ON m.sample = l.final_product_id AND m.assay_type = 'SEC'
LEFT JOIN source_batch b ON b.id = l.source_batch_id
GROUP BY b.format
"""

YIELD_BY_EXPRESSION_SYSTEM_SQL = """
SELECT b.expression_system, count(DISTINCT r.final_product_id) AS lots,
       avg(r.total_protein_quantity_mg) AS mean_yield_mg,
       avg(r.corrected_concentration_mgml) AS mean_conc_mg_ml
FROM product_results r
JOIN final_product f ON f.id = r.final_product_id AND f.archived = false
JOIN source_batch b ON b.id = f.source_batch_id
GROUP BY b.expression_system
"""

# Of several harvests the latest counts, of several comments the last in text order.
LOT_PROFILE_WITH_HARVEST_SQL = "WITH profile AS (" + LOT_PROFILE_SQL + """),
harvest AS (
  SELECT * FROM cell_results QUALIFY row_number() OVER (
    PARTITION BY source_batch_id
    ORDER BY actual_supernatant_harvest_date DESC NULLS LAST, source_batch_scientist DESC NULLS LAST) = 1
),
remark AS (SELECT sample_id, max(comment) AS comment FROM lc_ms GROUP BY sample_id)
SELECT p.*, h.actual_supernatant_harvest_date AS harvest_date, h.source_batch_scientist AS scientist,
       r.comment AS lc_ms_comment
FROM profile p LEFT JOIN harvest h ON h.source_batch_id = p.source_batch_id
LEFT JOIN remark r ON r.sample_id = p.final_product_id
"""

LOT_AC_SINS_SQL = """
WITH curated AS (SELECT * FROM final_product WHERE archived = false),
panel AS (
  SELECT * FROM ac_sins QUALIFY row_number() OVER (
    PARTITION BY final_product_id
    ORDER BY created_at DESC NULLS LAST, average_max_nm_od DESC NULLS LAST,
             wavelength_shift_relative_to_pbs_control DESC NULLS LAST, positive_control DESC NULLS LAST) = 1
)
SELECT c.id AS final_product_id, p.id AS parent_product_id, a.average_max_nm_od AS ac_sins_average_nm,
       a.wavelength_shift_relative_to_pbs_control AS ac_sins_nm_shift_pbsc,
       a.positive_control AS ac_sins_pct_pos_control, b.average_max_nm_od AS pac_sins_average_nm,
       b.wavelength_shift_relative_to_pbs_control AS pac_sins_nm_shift_pbsc,
       b.positive_control AS pac_sins_pct_pos_control
FROM curated c LEFT JOIN curated p ON p.id = c.parent_product_id
LEFT JOIN panel a ON a.final_product_id = c.id LEFT JOIN panel b ON b.final_product_id = p.id
"""
