"""Reference SQL (DuckDB dialect) for the lab operations reports, used as test oracles."""

# Curated lots whose parent link names a curated lot, with both SEC main purities.
PURIFICATION_STEP_GAIN_SQL = """
WITH curated AS (SELECT * FROM final_product WHERE archived = false),
sec AS (
  SELECT sample, max(percent_area) AS purity FROM hplc_peak
  WHERE assay_type = 'SEC' AND percent_area IS NOT NULL GROUP BY sample
)
SELECT c.id AS final_product_id, c.parent_product_id, c.format, s.purity, ps.purity AS parent_purity,
       s.purity - ps.purity AS gain
FROM curated c
JOIN curated p ON p.id = c.parent_product_id
JOIN sec s ON s.sample = c.id
JOIN sec ps ON ps.sample = c.parent_product_id
"""

# Days from each curated lot's registration to its first result, per panel.
_WAITS = """
WITH lots AS (
  SELECT id AS sample, created_at AS registered_at FROM final_product
  WHERE archived = false AND created_at IS NOT NULL
),
tagged AS (
  SELECT final_product_id AS sample, 'results' AS panel, created_at AS result_at FROM product_results
  UNION ALL SELECT sample_id, 'stability', created_at FROM stability
  UNION ALL SELECT final_product_id, 'polyreactivity', created_at FROM polyreactivity
  UNION ALL SELECT sample, 'ce', created_at FROM ce_peak
  UNION ALL SELECT sample, lower(assay_type), acquired_at FROM hplc_peak
    WHERE assay_type IN ('SEC', 'SCX', 'HIC', 'SMAC')
),
first AS (SELECT sample, panel, min(result_at) AS first_at FROM tagged GROUP BY sample, panel),
waits AS (
  SELECT f.panel, (epoch_us(f.first_at) - epoch_us(l.registered_at)) / 86400e6 AS days
  FROM first f JOIN lots l ON l.sample = f.sample
  WHERE f.first_at IS NOT NULL
)"""

ASSAY_TURNAROUND_WAITS_SQL = _WAITS + "\nSELECT panel, days FROM waits\n"

# Exact per-panel counts and means of the turnaround report (its percentiles are approximate).
ASSAY_TURNAROUND_EXACT_SQL = _WAITS + """
SELECT panel, count(*) AS lots, avg(days) AS mean_days, sum(CAST(days < 0 AS BIGINT)) AS before_registration
FROM waits GROUP BY panel
"""
