"""Reference SQL (DuckDB dialect) for the injection reports, used as test oracles."""

PURITY_VS_REFERENCE_SQL = """
WITH rows AS (
  SELECT sample, assay_type, acquired_at, percent_area,
    acquired_at - lag(acquired_at) OVER (PARTITION BY sample, assay_type ORDER BY acquired_at) <= INTERVAL 1 SECOND AS continued
  FROM hplc_peak WHERE assay_type IN ('SEC', 'SCX', 'HIC', 'SMAC') AND isfinite(percent_area)
),
numbered AS (
  SELECT *, count(*) FILTER (continued IS NOT TRUE) OVER (
    PARTITION BY sample, assay_type ORDER BY acquired_at RANGE UNBOUNDED PRECEDING) AS run FROM rows
),
runs AS (
  SELECT sample, assay_type, min(acquired_at) AS injected_at, max(percent_area) AS purity
  FROM numbered GROUP BY sample, assay_type, run
)
SELECT s.sample, s.assay_type, s.injected_at, s.purity, r.injected_at AS reference_at, r.purity AS reference_purity,
  s.purity - r.purity AS purity_difference
FROM (SELECT * FROM runs WHERE sample <> 'FP000000000001') s
ASOF LEFT JOIN (SELECT * FROM runs WHERE sample = 'FP000000000001') r
  ON s.assay_type = r.assay_type AND s.injected_at > r.injected_at
"""

NEW_PEAKS_SQL = """
WITH peaks AS (
  SELECT sample, assay_type, acquired_at::DATE AS measured_on, retention_time,
    max(percent_area) FILTER (isfinite(percent_area)) AS percent_area
  FROM hplc_peak WHERE assay_type IN ('SEC', 'SCX', 'HIC', 'SMAC') AND isfinite(retention_time) GROUP BY ALL
),
times AS (
  SELECT sample, assay_type, retention_time, min(measured_on) AS first_on, max(measured_on) AS last_on
  FROM peaks GROUP BY ALL
),
matched AS (
  SELECT a.sample, a.assay_type, a.retention_time, min(b.first_on) AS first_on, max(b.last_on) AS last_on
  FROM times a JOIN times b ON a.sample = b.sample AND a.assay_type = b.assay_type
    AND round(abs(a.retention_time - b.retention_time), 6) <= 0.2
  GROUP BY ALL
),
started AS (SELECT sample, assay_type, min(measured_on) AS started_on FROM peaks GROUP BY ALL)
SELECT p.sample, p.assay_type, p.measured_on, p.retention_time, p.percent_area, m.last_on > p.measured_on AS seen_again
FROM peaks p JOIN matched m USING (sample, assay_type, retention_time) JOIN started s USING (sample, assay_type)
WHERE s.started_on < p.measured_on AND m.first_on >= p.measured_on
"""
