"""Reference SQL (DuckDB dialect) for the composition and link-list queries.

Written from the definitions of the queries, not from the DataFrame plans:
links are matched with ``list_contains`` (a plain membership test) and the
composition report forms every combination of the six slots literally, so
these queries double as brute-force checks of the exploded equi-joins and of
the combination shortcut in ``lablens.plans.composition``. MW target 150000.
"""


def ids_of(text: str) -> str:
    """The ids of a JSON list text when it is an array of strings, else NULL."""
    return (f"(CASE WHEN json_valid({text}) THEN CASE WHEN json_type({text}) = 'ARRAY' AND "
            f"coalesce(list_bool_and(list_transform(json_extract({text}, '$[*]'), "
            f"lambda e: json_type(e) = 'VARCHAR')), true) "
            f"THEN json_extract_string({text}, '$[*]') END END)")


def status_of(text: str) -> str:
    return f"(CASE WHEN {text} IS NULL THEN 'null' WHEN {ids_of(text)} IS NOT NULL THEN 'ok' ELSE 'bad' END)"


def _number(col: str) -> str:
    return f"TRY_CAST(nullif(regexp_extract({col}, 'E([0-9]+)', 1), '') AS INTEGER)"


_PROCS = f"""
procs AS (
  SELECT *, {ids_of('entity')} AS allow_ids, {ids_of('expression_dnas')} AS dna_ids
  FROM source_process
  WHERE final_protein_complex_mw_computed BETWEEN 125000 AND 175000 AND volume_ml NOT IN (96, 192)
)"""

_COMP = _PROCS + f""",
dna AS (
  SELECT id, expressed_protein_mw_computed AS dna_mw, variable_chain_dna_subsequences AS dna_chains,
         entity AS dna_entity, {ids_of('part_subsequences')} AS part_ids,
         {ids_of('variable_chain_dna_subsequences')} AS chain_ids
  FROM expression_dna
),
proc_dna AS (
  SELECT p.id AS process_id, p.name AS process, p.allow_ids, d.id AS dna_id
  FROM procs p LEFT JOIN expression_dna d ON list_contains(p.dna_ids, d.id)
),
comp AS (
  SELECT pd.process_id, pd.process, pd.allow_ids, pd.dna_id, d.dna_mw, d.dna_chains, d.dna_entity,
         pt.id AS part_id, pt.registry_id AS part_registry_id, pt.descriptive_name AS part_name,
         pt.part_type, pt.amino_acids, vc.id AS chain_id
  FROM proc_dna pd
  LEFT JOIN dna d ON d.id = pd.dna_id
  LEFT JOIN dna_part pt ON list_contains(d.part_ids, pt.id)
  LEFT JOIN variable_chain vc ON list_contains(d.chain_ids, vc.id)
)"""

_NOT_PLACEHOLDER = "e.registry_id NOT IN ('ENTITY_001', 'ENTITY_002')"
_ADMITTED = "(len(c.allow_ids) = 0 OR list_contains(c.allow_ids, e.id))"
_ACTIVE = "(e.id IS NOT NULL AND e.archived = false)"

_FAB_COLS = f"""c.process, c.dna_id, c.part_registry_id, c.part_id, c.part_name, e.id AS entity_id,
  e.registry_id AS entity_registry_id, e.bispecific_target_descriptive_naming AS target, c.dna_chains,
  c.dna_entity, {_number('e.registry_id')} AS entity_number_parsed"""

_SLOTS = _COMP + f""",
fc1 AS (
  SELECT DISTINCT c.process, c.dna_id, c.part_registry_id, c.part_id, c.part_name,
         e.registry_id AS entity_registry_id
  FROM comp c LEFT JOIN entity e ON e.vl = c.chain_id AND {_NOT_PLACEHOLDER}
  WHERE c.dna_mw > 30000 AND c.part_registry_id IN ('PART_001', 'PART_002', 'PART_003', 'PART_004', 'PART_005', 'PART_006', 'PART_007')
),
fc3 AS (
  SELECT DISTINCT c.process, c.dna_id, c.part_registry_id, c.part_id, c.part_name,
         e.registry_id AS entity_registry_id
  FROM comp c LEFT JOIN entity e ON e.vl = c.chain_id AND {_NOT_PLACEHOLDER}
  WHERE c.dna_mw > 30000 AND c.part_registry_id IN ('PART_003', 'PART_004', 'PART_008', 'PART_009', 'PART_010', 'PART_011', 'PART_012', 'PART_013')
),
fab_m AS (
  SELECT DISTINCT {_FAB_COLS}
  FROM comp c LEFT JOIN entity e ON e.vl = c.chain_id AND {_NOT_PLACEHOLDER}
  WHERE c.dna_mw < 30000 AND c.part_registry_id IN ('PART_014')
),
fab_b AS (
  SELECT DISTINCT {_FAB_COLS}, vc.name AS chain_name, e.vh, e.entity_number,
         CASE WHEN c.part_registry_id IN ('PART_015', 'PART_016') THEN 'B1/B2' ELSE 'other' END AS part_label
  FROM comp c LEFT JOIN entity e ON e.vh = c.chain_id AND {_NOT_PLACEHOLDER} AND {_ADMITTED}
  LEFT JOIN variable_chain vc ON vc.id = c.chain_id
  WHERE c.dna_mw < 30000 AND c.part_registry_id IN ('PART_015', 'PART_016', 'PART_017') AND {_ACTIVE}
),
fab_a AS (
  SELECT DISTINCT {_FAB_COLS}, vc.name AS chain_name, e.vh, e.entity_number, 'ck/CH1' AS part_label
  FROM comp c LEFT JOIN entity e ON e.vh = c.chain_id AND {_NOT_PLACEHOLDER} AND {_ADMITTED}
  LEFT JOIN variable_chain vc ON vc.id = c.chain_id
  WHERE c.dna_mw < 30000 AND c.part_registry_id IN ('PART_014', 'PART_018') AND {_ACTIVE}
    AND e.registry_id <> 'ENTITY_003'
),
fab_t AS (
  SELECT DISTINCT {_FAB_COLS}, vc.name AS chain_name, e.vh, e.entity_number,
         CASE WHEN c.part_registry_id = 'PART_019' THEN 'T1/T2'
              WHEN c.part_registry_id = 'PART_020' THEN 'T1/T2 Tmopt' ELSE 'other' END AS part_label
  FROM comp c LEFT JOIN entity e ON e.vh = c.chain_id AND {_NOT_PLACEHOLDER} AND {_ADMITTED}
  LEFT JOIN variable_chain vc ON vc.id = c.chain_id
  WHERE c.part_registry_id IN ('PART_019', 'PART_020', 'PART_021')
    AND (c.dna_mw < 30000 OR (c.dna_mw IS NULL AND {_ACTIVE}))
)"""


def _cand(slot: str) -> str:
    return (f"c_{slot} AS (SELECT n.process, s.entity_registry_id AS {slot} FROM names n "
            f"LEFT JOIN (SELECT DISTINCT process, entity_registry_id FROM {slot}) s ON s.process = n.process)")


_REPORT = _SLOTS + """,
names AS (SELECT DISTINCT name AS process FROM procs),
""" + ",\n".join(_cand(s) for s in ("fc1", "fc3", "fab_m", "fab_b", "fab_a", "fab_t")) + """,
combos AS (
  SELECT n.process, m.fab_m AS m, b.fab_b AS b, a.fab_a AS a, t.fab_t AS t
  FROM names n
  JOIN c_fc1 f1 ON f1.process = n.process
  JOIN c_fc3 f3 ON f3.process = n.process
  JOIN c_fab_m m ON m.process = n.process
  JOIN c_fab_b b ON b.process = n.process
  JOIN c_fab_a a ON a.process = n.process
  JOIN c_fab_t t ON t.process = n.process
  WHERE (b.fab_b IS NULL OR b.fab_b = f1.fc1 OR b.fab_b = f3.fc3)
    AND (a.fab_a IS NULL OR a.fab_a = f1.fc1 OR a.fab_a = f3.fc3)
    AND (t.fab_t IS NULL OR t.fab_t = f1.fc1 OR t.fab_t = f3.fc3)
),
report AS (
  SELECT DISTINCT p.id, p.name AS process, p.entity AS spentity, p.format,
         p.created_at AS process_registered_at,
         c.m AS m_entity_id, c.b AS b_entity_id, c.a AS a_entity_id, c.t AS t_entity_id,
         """ + ", ".join(f"{_number('c.' + s)} AS {s}_entity_number" for s in "mbat") + """
  FROM procs p JOIN combos c ON c.process = p.name
)"""

PROCESS_COHORT_SQL = "WITH" + _PROCS + """
SELECT id, name AS process, entity AS spentity, format, created_at AS process_registered_at FROM procs
"""

PROCESS_COMPONENTS_SQL = "WITH" + _COMP + """
SELECT DISTINCT process_id, process, dna_id, dna_mw, part_id, part_registry_id, part_type, chain_id FROM comp
"""

FC1_SLOT_SQL = "WITH" + _SLOTS + "\nSELECT * FROM fc1\n"
FC3_SLOT_SQL = "WITH" + _SLOTS + "\nSELECT * FROM fc3\n"
FAB_M_SLOT_SQL = "WITH" + _SLOTS + "\nSELECT * FROM fab_m\n"
FAB_B_SLOT_SQL = "WITH" + _SLOTS + "\nSELECT * FROM fab_b\n"
FAB_A_SLOT_SQL = "WITH" + _SLOTS + "\nSELECT * FROM fab_a\n"
FAB_T_SLOT_SQL = "WITH" + _SLOTS + "\nSELECT * FROM fab_t\n"

LINKER_SEQUENCES_SQL = "WITH" + _COMP + """
SELECT DISTINCT process, dna_id, part_registry_id, part_id, part_name, part_type, amino_acids
FROM comp WHERE part_type = 'Linker' AND dna_mw > 30000
"""

COMPOSITION_REPORT_SQL = "WITH" + _REPORT + """
SELECT * FROM report ORDER BY process ASC NULLS LAST
"""

ENTITY_PROCESS_USAGE_SQL = "WITH" + _REPORT + """,
used AS (
  SELECT id, 'm' AS arm, m_entity_id AS e FROM report UNION ALL
  SELECT id, 'b', b_entity_id FROM report UNION ALL
  SELECT id, 'a', a_entity_id FROM report UNION ALL
  SELECT id, 't', t_entity_id FROM report
)
SELECT e AS entity_registry_id, count(DISTINCT id) AS processes, list_sort(list(DISTINCT arm)) AS arms
FROM used WHERE e IS NOT NULL GROUP BY e
"""

BISPECIFIC_PAIR_INVENTORY_SQL = "WITH" + _REPORT + """
SELECT b_entity_id, a_entity_id, count(DISTINCT id) AS processes, b_entity_id = a_entity_id AS same_binder
FROM report WHERE b_entity_id IS NOT NULL AND a_entity_id IS NOT NULL
GROUP BY b_entity_id, a_entity_id
"""

MEMBERSHIP_JOIN_INNER_SQL = f"""
SELECT DISTINCT p.id AS process_id, d.id AS dna_id
FROM source_process p JOIN expression_dna d ON list_contains({ids_of('p.expression_dnas')}, d.id)
"""

MEMBERSHIP_JOIN_LEFT_SQL = f"""
SELECT DISTINCT p.id AS process_id, d.id AS dna_id
FROM source_process p LEFT JOIN expression_dna d ON list_contains({ids_of('p.expression_dnas')}, d.id)
"""

ALLOW_LIST_JOIN_SQL = f"""
WITH pd AS (
  SELECT p.id AS process_id, {ids_of('p.entity')} AS allow_ids, d.variable_chain_dna_subsequences AS chains
  FROM source_process p JOIN expression_dna d ON list_contains({ids_of('p.expression_dnas')}, d.id)
),
pc AS (
  SELECT DISTINCT process_id, allow_ids, unnest({ids_of('chains')}) AS chain_id FROM pd
)
SELECT DISTINCT pc.process_id, pc.chain_id, e.id AS entity_id
FROM pc LEFT JOIN entity e ON e.vh = pc.chain_id
  AND (len(pc.allow_ids) = 0 OR list_contains(pc.allow_ids, e.id))
WHERE pc.chain_id IS NOT NULL
"""

PARSE_ID_LISTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, id AS row_id, '{c}' AS column_name, {ids_of(c)} AS ids, "
    f"{status_of(c)} AS status FROM {t}"
    for t, c in [("source_process", "entity"), ("source_process", "expression_dnas"),
                 ("expression_dna", "variable_chain_dna_subsequences"),
                 ("expression_dna", "part_subsequences")]
)
