"""Reference SQL (DuckDB dialect) for the developability reports, used as test oracles."""

LOT_RESULTS_LONG_SQL = """
WITH cells AS (
  SELECT final_product_id AS sample, 'product_results' AS source, NULL AS kind, NULL AS peak, measure, value,
         created_at AS measured_at, NULL AS entry_id
  FROM (SELECT DISTINCT * FROM product_results) UNPIVOT (value FOR measure IN (
    expression_yield_ugml, total_protein_quantity_mg, corrected_concentration_mgml))
  UNION ALL
  SELECT sample_id, 'stability', NULL, NULL, measure, value, created_at, NULL
  FROM (SELECT DISTINCT * FROM stability) UNPIVOT (value FOR measure IN (
    tm1_c, z_ave_dia_nm, pdi, tagg_266_c, tagg_473_c))
  UNION ALL
  SELECT final_product_id, 'polyreactivity', NULL, NULL, measure, value, created_at, entry_id
  FROM (SELECT DISTINCT * FROM polyreactivity) UNPIVOT (value FOR measure IN (
    insulin_positive_control, insulin_average_od, insulin_cv, dna_positive_control, dna_average_od, dna_cv))
  UNION ALL
  SELECT final_product_id, 'ac_sins', NULL, NULL, measure, value, created_at, entry_id
  FROM (SELECT DISTINCT * FROM ac_sins) UNPIVOT (value FOR measure IN (
    average_max_nm_od, wavelength_shift_relative_to_pbs_control, positive_control))
  UNION ALL
  SELECT sample, 'ce_peak', gel_types, NULL, measure, value, created_at, entry_id
  FROM (SELECT DISTINCT * FROM ce_peak) UNPIVOT (value FOR measure IN (purity, size_kda))
  UNION ALL
  SELECT sample, 'hplc_peak', assay_type, peak_number, measure, value, acquired_at, entry_id
  FROM (SELECT DISTINCT * FROM hplc_peak) UNPIVOT (value FOR measure IN (
    percent_area, retention_time, height, area))
)
SELECT c.sample, c.source, c.kind, c.peak, c.measure, c.value, c.measured_at, e.display_id AS experiment
FROM cells c LEFT JOIN entry e ON e.id = c.entry_id
"""

# Every lot is ranked among all lots with the same measure.
DEVELOPABILITY_FLAGS_SQL = """
WITH tm AS (SELECT sample_id AS id, min(tm1_c) AS v FROM stability WHERE NOT isnan(tm1_c) GROUP BY 1),
sec AS (SELECT sample AS id, max(percent_area) AS v FROM hplc_peak
        WHERE assay_type = 'SEC' AND NOT isnan(percent_area) GROUP BY 1),
ins AS (SELECT final_product_id AS id, max(insulin_average_od) AS v FROM polyreactivity
        WHERE NOT isnan(insulin_average_od) GROUP BY 1),
dna AS (SELECT final_product_id AS id, max(dna_average_od) AS v FROM polyreactivity
        WHERE NOT isnan(dna_average_od) GROUP BY 1),
acs AS (SELECT final_product_id AS id, max(wavelength_shift_relative_to_pbs_control) AS v FROM ac_sins
        WHERE NOT isnan(wavelength_shift_relative_to_pbs_control) GROUP BY 1),
lots AS (
  SELECT f.id AS final_product_id, tm.v AS tm, sec.v AS sec_purity, ins.v AS polyins_od, dna.v AS polydna_od,
         acs.v AS ac_sins_shift
  FROM final_product f LEFT JOIN tm ON tm.id = f.id LEFT JOIN sec ON sec.id = f.id LEFT JOIN ins ON ins.id = f.id
  LEFT JOIN dna ON dna.id = f.id LEFT JOIN acs ON acs.id = f.id
  WHERE f.archived = false AND coalesce(tm.v, sec.v, ins.v, dna.v, acs.v) IS NOT NULL
),
ranked AS (
  SELECT *,
    10 * (rank() OVER (ORDER BY tm DESC NULLS LAST) - 1) >= 9 * count(tm) OVER () AND tm IS NOT NULL AS f1,
    10 * (rank() OVER (ORDER BY sec_purity DESC NULLS LAST) - 1) >= 9 * count(sec_purity) OVER ()
      AND sec_purity IS NOT NULL AS f2,
    10 * (rank() OVER (ORDER BY polyins_od NULLS LAST) - 1) >= 9 * count(polyins_od) OVER ()
      AND polyins_od IS NOT NULL AS f3,
    10 * (rank() OVER (ORDER BY polydna_od NULLS LAST) - 1) >= 9 * count(polydna_od) OVER ()
      AND polydna_od IS NOT NULL AS f4,
    10 * (rank() OVER (ORDER BY ac_sins_shift NULLS LAST) - 1) >= 9 * count(ac_sins_shift) OVER ()
      AND ac_sins_shift IS NOT NULL AS f5
  FROM lots
),
named AS (
  SELECT *, list_filter([CASE WHEN f5 THEN 'ac_sins_shift' END, CASE WHEN f4 THEN 'polydna_od' END,
                         CASE WHEN f3 THEN 'polyins_od' END, CASE WHEN f2 THEN 'sec_purity' END,
                         CASE WHEN f1 THEN 'tm' END], lambda x: x IS NOT NULL) AS flagged
  FROM ranked
)
SELECT final_product_id, tm, sec_purity, polyins_od, polydna_od, ac_sins_shift, flagged,
       CAST(len(flagged) AS INTEGER) AS flags
FROM named
"""

CDR_LIABILITY_SCAN_SQL = """
WITH used AS (
  SELECT id, registry_id, 'VH' AS chain, vh AS chain_id FROM entity WHERE archived = false
  UNION ALL SELECT id, registry_id, 'VL', vl FROM entity WHERE archived = false
),
cdrs AS (
  SELECT id, 1 AS cdr, cdr1 AS letters FROM variable_chain WHERE archived = false
  UNION ALL SELECT id, 2, cdr2 FROM variable_chain WHERE archived = false
  UNION ALL SELECT id, 3, cdr3 FROM variable_chain WHERE archived = false
),
spots AS (SELECT *, unnest(range(1, length(letters) + 1)) AS position FROM cdrs WHERE letters IS NOT NULL),
motifs(liability, pattern, n) AS (
  VALUES ('deamidation', '[Nn][Gg]', 2), ('isomerisation', '[Dd][Gg]', 2),
         ('glycosylation', '[Nn][^Pp][SsTt]', 3), ('cysteine', '[Cc]', 1)
)
SELECT u.id, u.registry_id AS entity_id, u.chain, s.cdr, CAST(s.position AS INTEGER) AS position, m.liability,
       substr(s.letters, s.position, m.n) AS motif
FROM used u JOIN spots s ON s.id = u.chain_id
JOIN motifs m ON regexp_full_match(substr(s.letters, s.position, m.n), m.pattern)
"""

LOT_PURITY_DRIFT_SQL = """
WITH daily AS (
  SELECT sample, CAST(acquired_at AS DATE) AS date, max(percent_area) AS purity FROM hplc_peak
  WHERE assay_type = 'SEC' AND isfinite(percent_area) GROUP BY ALL
)
SELECT sample, count(*) AS dates, min(date) AS first_date, max(date) AS last_date,
       arg_min(purity, date) AS first_purity, arg_max(purity, date) AS last_purity,
       30 * regr_slope(purity, date - DATE '2020-01-01') AS change_per_30_days
FROM daily GROUP BY sample HAVING count(*) >= 2
"""

# Measures without replicates keep a row of zeros.
ASSAY_REPEATABILITY_SQL = """
WITH cells AS (
  SELECT 'product_results' AS table_name, final_product_id AS lot, measure, value
  FROM (SELECT DISTINCT * FROM product_results) UNPIVOT INCLUDE NULLS (value FOR measure IN (
    expression_yield_ugml, total_protein_quantity_mg, corrected_concentration_mgml))
  UNION ALL
  SELECT 'stability', sample_id, measure, value
  FROM (SELECT DISTINCT * FROM stability) UNPIVOT INCLUDE NULLS (value FOR measure IN (
    tm1_c, z_ave_dia_nm, pdi, tagg_266_c, tagg_473_c))
  UNION ALL
  SELECT 'polyreactivity', final_product_id, measure, value
  FROM (SELECT DISTINCT * FROM polyreactivity) UNPIVOT INCLUDE NULLS (value FOR measure IN (
    insulin_positive_control, insulin_average_od, insulin_cv, dna_positive_control, dna_average_od, dna_cv))
  UNION ALL
  SELECT 'ac_sins', final_product_id, measure, value
  FROM (SELECT DISTINCT * FROM ac_sins) UNPIVOT INCLUDE NULLS (value FOR measure IN (
    average_max_nm_od, wavelength_shift_relative_to_pbs_control, positive_control))
),
lots AS (
  SELECT table_name, measure, lot, count(value) AS n, min(value) <> max(value) AS differs,
         var_pop(value) * count(value) AS squares
  FROM (SELECT table_name, measure, lot, CASE WHEN isfinite(value) THEN value END AS value FROM cells)
  GROUP BY ALL
)
SELECT table_name, measure, count(*) FILTER (n >= 2) AS lots,
       CAST(coalesce(sum(n) FILTER (n >= 2), 0) AS BIGINT) AS results,
       count(*) FILTER (n >= 2 AND differs) AS lots_differing,
       sqrt(sum(squares) FILTER (n >= 2) / (sum(n) FILTER (n >= 2) - count(*) FILTER (n >= 2))) AS pooled_sd
FROM lots GROUP BY table_name, measure
"""
