"""DuckDB SQL stating the final tables of the stream jobs over a whole export."""

from lablens.plans.qc_sql import SEC_MAIN_PEAK_SQL

# The SEC main peak maintained by the stream equals the batch report.
SEC_MAIN_PEAK_STREAM_SQL = SEC_MAIN_PEAK_SQL

# The ingested peak table holds each distinct row once.
HPLC_PEAK_STREAM_INGEST_SQL = """
SELECT DISTINCT sample, assay_type, peak_number, percent_area, retention_time, height, area, entry_id, acquired_at
FROM hplc_peak
"""

HOURLY_INJECTION_COUNTS_STREAM_SQL = """
SELECT date_trunc('hour', acquired_at) AS hour, assay_type, count(*) AS rows
FROM hplc_peak GROUP BY ALL
"""

OVERDUE_LOTS_SQL = """
WITH results AS (
  SELECT final_product_id AS id, created_at AS measured_at FROM product_results
  UNION ALL SELECT sample_id, created_at FROM stability
  UNION ALL SELECT final_product_id, created_at FROM polyreactivity
  UNION ALL SELECT final_product_id, created_at FROM ac_sins
  UNION ALL SELECT sample, created_at FROM ce_peak
  UNION ALL SELECT sample, acquired_at FROM hplc_peak
),
lots AS (
  SELECT f.id AS final_product_id, f.source_batch_id, f.created_at AS registered_at, f.created_at + INTERVAL 720 HOURS AS due_at,
    (SELECT min(measured_at) FROM results r WHERE r.id = f.id) AS first_result_at
  FROM final_product f WHERE f.archived = false AND f.created_at IS NOT NULL
)
SELECT * FROM lots WHERE due_at <= TIMESTAMP '2026-01-01' AND (first_result_at IS NULL OR first_result_at > due_at)
"""
