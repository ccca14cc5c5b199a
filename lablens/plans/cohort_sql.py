"""Reference SQL (DuckDB dialect) for the cohort queries, used as test oracles.

Parameters are those of the registered runs: MW target 150000, format
'format 1' for the attribute filter, no name list, and recency measured
1095 days back from 2025-12-31 00:00.
"""

_BATCHES = ("SELECT * FROM source_batch WHERE final_protein_complex_mw_computed BETWEEN 125000 AND 175000 "
            "AND volume_ml NOT IN (96, 192)")
_PROCESSES = ("SELECT * FROM source_process WHERE final_protein_complex_mw_computed BETWEEN 125000 AND 175000 "
              "AND volume_ml NOT IN (96, 192)")

COHORT_BY_ATTRIBUTE_SQL = f"""
SELECT id, name, 'batch' AS kind FROM ({_BATCHES}) WHERE format = 'format 1'
UNION ALL
SELECT id, name, 'process' AS kind FROM ({_PROCESSES}) WHERE format = 'format 1'
"""

COHORT_BY_NAMES_SQL = f"""
SELECT id, name, 'batch' AS kind FROM ({_BATCHES})
UNION ALL
SELECT id, name, 'process' AS kind FROM ({_PROCESSES})
"""

COHORT_RECENT_TIMESTAMP_SQL = f"""
SELECT id, name, created_at FROM ({_BATCHES})
WHERE created_at >= TIMESTAMP '2025-12-31 00:00:00' - INTERVAL 1095 DAY
"""

COHORT_RECENT_DATE_SQL = f"""
SELECT id, name AS process, created_at AS process_registered_at FROM ({_PROCESSES})
WHERE CAST(created_at AS DATE) >= DATE '2025-12-31' - 1095
"""
