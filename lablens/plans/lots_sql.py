"""Reference SQL (DuckDB dialect) for the lot statistics, used as test oracles."""

PURIFICATION_RECOVERY_SQL = """
WITH RECURSIVE mass AS (
  SELECT final_product_id AS id, avg(total_protein_quantity_mg) FILTER (isfinite(total_protein_quantity_mg)) AS mg
  FROM (SELECT DISTINCT * FROM product_results) GROUP BY 1
),
below AS (
  SELECT p.id AS ancestor, c.id, 1 AS steps FROM final_product p JOIN final_product c ON c.parent_product_id = p.id
  UNION ALL
  SELECT b.ancestor, c.id, b.steps + 1 FROM below b JOIN final_product c ON c.parent_product_id = b.id WHERE b.id <> b.ancestor
),
ends AS (
  SELECT b.*, m.mg, b.id NOT IN (SELECT parent_product_id FROM final_product WHERE parent_product_id IS NOT NULL) AS is_end
  FROM below b LEFT JOIN mass m USING (id)
)
SELECT ancestor AS final_product_id, count(*) AS descendants, count(*) FILTER (is_end) AS end_lots, max(steps)::INT AS steps,
  count(ends.mg) FILTER (is_end) AS end_lots_weighed, any_value(own.mg) AS own_mg, sum(ends.mg) FILTER (is_end) AS end_mg,
  100 * sum(ends.mg) FILTER (is_end) / nullif(any_value(own.mg), 0) AS recovery_pct
FROM ends LEFT JOIN mass own ON own.id = ends.ancestor
GROUP BY ancestor HAVING NOT bool_or(ends.id = ancestor)
"""

# One list of values per group; a median is right if at most 51 % of them lie on either side.
QC_SUMMARY_CUBE_SQL = """
WITH lots AS (
  SELECT f.id, nullif(trim(lower(b.project), E' \\t\\n\\r'), '') AS project, nullif(trim(lower(b.format), E' \\t\\n\\r'), '') AS format,
    nullif(trim(lower(b.expression_system), E' \\t\\n\\r'), '') AS expression_system,
    (SELECT max(percent_area) FROM hplc_peak h WHERE h.sample = f.id AND h.assay_type = 'SEC' AND isfinite(percent_area)) AS purity,
    (SELECT max(total_protein_quantity_mg) FROM product_results r
     WHERE r.final_product_id = f.id AND isfinite(total_protein_quantity_mg)) AS mg
  FROM final_product f JOIN source_batch b ON f.source_batch_id = b.id WHERE f.archived = false
)
SELECT concat_ws(',', CASE WHEN grouping(project) = 0 THEN 'project' END, CASE WHEN grouping(format) = 0 THEN 'format' END,
    CASE WHEN grouping(expression_system) = 0 THEN 'expression_system' END) AS grouped_by,
  project, format, expression_system, count(*) AS lots,
  list(purity) FILTER (purity IS NOT NULL) AS purities, list(mg) FILTER (mg IS NOT NULL) AS yields
FROM lots GROUP BY CUBE (project, format, expression_system)
"""

_PURITIES = " UNION ALL ".join(
    f"SELECT sample AS id, '{a.lower()}_purity' AS measure, max(percent_area) AS value FROM hplc_peak "
    f"WHERE assay_type = '{a}' AND isfinite(percent_area) GROUP BY 1" for a in ("SEC", "SCX", "HIC", "SMAC"))
_MEANS = " UNION ALL ".join(
    f"SELECT {sample} AS id, measure, round(avg(value), 9) AS value FROM (SELECT DISTINCT * FROM {table}) "
    f"UNPIVOT (value FOR measure IN ({columns})) WHERE isfinite(value) GROUP BY 1, 2" for table, sample, columns in (
        ("product_results", "final_product_id", "expression_yield_ugml, total_protein_quantity_mg, corrected_concentration_mgml"),
        ("stability", "sample_id", "tm1_c, z_ave_dia_nm, pdi, tagg_266_c, tagg_473_c"),
        ("polyreactivity", "final_product_id",
         "insulin_positive_control, insulin_average_od, insulin_cv, dna_positive_control, dna_average_od, dna_cv"),
        ("ac_sins", "final_product_id", "average_max_nm_od, wavelength_shift_relative_to_pbs_control, positive_control")))

ASSAY_CORRELATIONS_SQL = f"""
WITH lot_values AS (
  SELECT v.* FROM ({_MEANS} UNION ALL {_PURITIES}) v WHERE id IN (SELECT id FROM final_product WHERE archived = false)
),
names AS (SELECT DISTINCT measure FROM ({_MEANS} UNION ALL {_PURITIES})),
pairs AS (
  SELECT a.measure AS measure_a, b.measure AS measure_b, a.value AS x, b.value AS y
  FROM lot_values a JOIN lot_values b ON a.id = b.id AND a.measure < b.measure
),
ranked AS (
  SELECT measure_a, measure_b,
    rank() OVER (PARTITION BY measure_a, measure_b ORDER BY x) + (count(*) OVER (PARTITION BY measure_a, measure_b, x) - 1) / 2 AS rx,
    rank() OVER (PARTITION BY measure_a, measure_b ORDER BY y) + (count(*) OVER (PARTITION BY measure_a, measure_b, y) - 1) / 2 AS ry
  FROM pairs
)
SELECT a.measure AS measure_a, b.measure AS measure_b, count(rx) AS lots,
  CASE WHEN count(DISTINCT rx) > 1 AND count(DISTINCT ry) > 1 THEN corr(rx, ry) END AS correlation
FROM names a JOIN names b ON a.measure < b.measure LEFT JOIN ranked r ON r.measure_a = a.measure AND r.measure_b = b.measure
GROUP BY ALL
"""
