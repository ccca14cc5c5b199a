"""Reference SQL (DuckDB dialect) for the audits and exact trend queries.

The trend queries default to the most injected sample (ties: the greatest
sample id), as the DataFrame plans do when no sample is given.
"""

from lablens.plans.composition_sql import ids_of

_RESULTS = {
    "product_results": "final_product_id",
    "stability": "sample_id",
    "polyreactivity": "final_product_id",
    "ce_peak": "sample",
    "hplc_peak": "sample",
}

ORPHAN_RESULTS_AUDIT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, count(*) AS rows,
       count(*) FILTER (WHERE f.id IS NULL) AS orphan_rows,
       count(DISTINCT CASE WHEN f.id IS NULL THEN r.{c} END) AS orphan_lots
FROM {t} r LEFT JOIN final_product f ON f.id = r.{c}"""
    for t, c in _RESULTS.items()
)

_LINKS = [
    ("final_product", "source_batch_id", "source_batch", False),
    ("final_product", "parent_product_id", "final_product", False),
    ("entity", "vh", "variable_chain", False),
    ("entity", "vl", "variable_chain", False),
    ("source_process", "expression_dnas", "expression_dna", True),
    ("source_process", "entity", "entity", True),
    ("expression_dna", "variable_chain_dna_subsequences", "variable_chain", True),
    ("expression_dna", "part_subsequences", "dna_part", True),
]


def _link(table: str, col: str, target: str, is_list: bool) -> str:
    ref = f"unnest({ids_of(col)})" if is_list else col
    return f"""SELECT '{table}.{col}' AS link, count(*) AS "references",
       count(*) FILTER (WHERE r NOT IN (SELECT id FROM {target})) AS dangling
FROM (SELECT {ref} AS r FROM {table}) WHERE r IS NOT NULL"""


DANGLING_LINK_AUDIT_SQL = "\nUNION ALL\n".join(_link(*link) for link in _LINKS)

_TOP_SAMPLE = "(SELECT sample FROM hplc_peak GROUP BY sample ORDER BY count(*) DESC, sample DESC LIMIT 1)"

SAMPLE_MONTHLY_SEC_TREND_SQL = f"""
SELECT CAST(date_trunc('month', acquired_at) AS DATE) AS month, max(percent_area) AS max_percent_area,
       avg(CASE WHEN percent_area >= 50 THEN retention_time END) AS mean_retention_time,
       count(*) AS rows
FROM hplc_peak WHERE sample = {_TOP_SAMPLE} AND assay_type = 'SEC'
GROUP BY 1
"""

REFERENCE_STANDARD_CONTROL_LIMITS_SQL = f"""
WITH monthly AS (
  SELECT CAST(date_trunc('month', acquired_at) AS DATE) AS month, max(percent_area) AS value
  FROM hplc_peak
  WHERE sample = {_TOP_SAMPLE} AND assay_type = 'SEC' AND percent_area IS NOT NULL
  GROUP BY 1
),
s AS (
  SELECT month, value,
         count(value) OVER w AS k, avg(value) OVER w AS m, stddev_samp(value) OVER w AS sd
  FROM monthly
  WINDOW w AS (ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT month, value, CASE WHEN k >= 3 THEN m END AS mean, CASE WHEN k >= 3 THEN sd END AS sd,
       coalesce(k >= 3 AND (value > m + 3 * sd OR value < m - 3 * sd), false) AS out_of_control
FROM s
"""

HEAVY_HITTER_SAMPLES_SQL = """
SELECT sample, count(*) AS rows, count(*) / (SELECT count(*) FROM hplc_peak) AS share
FROM hplc_peak GROUP BY sample
HAVING count(*) >= 0.01 * (SELECT count(*) FROM hplc_peak)
"""
