"""Reference SQL (DuckDB dialect) for the sequence queries, used as test oracles.

The near-duplicate and family queries are brute force here (all pairs, a
recursive closure), which is what makes them useful checks of the
equi-join and iterative plans in ``lablens.plans.sequences`` and
``lablens.plans.graphs``.
"""

ENTITY_CHAINS_SQL = "SELECT id, registry_id, vh, vl FROM entity WHERE archived = false"

CDR_REPORT_SQL = """
WITH ch AS (SELECT * FROM variable_chain WHERE archived = false)
SELECT e.registry_id AS entity_id,
       h.cdr1 AS vh_cdr1, h.cdr2 AS vh_cdr2, h.cdr3 AS vh_cdr3,
       l.cdr1 AS vl_cdr1, l.cdr2 AS vl_cdr2, l.cdr3 AS vl_cdr3,
       coalesce(h.cdr1, '') || coalesce(h.cdr2, '') || coalesce(h.cdr3, '') AS vh_cdrs,
       coalesce(l.cdr1, '') || coalesce(l.cdr2, '') || coalesce(l.cdr3, '') AS vl_cdrs,
       coalesce(h.cdr1, '') || coalesce(h.cdr2, '') || coalesce(h.cdr3, '')
         || coalesce(l.cdr1, '') || coalesce(l.cdr2, '') || coalesce(l.cdr3, '') AS vhvl_cdrs
FROM entity e
LEFT JOIN ch h ON h.id = e.vh
LEFT JOIN ch l ON l.id = e.vl
WHERE e.archived = false
ORDER BY entity_id ASC NULLS LAST
"""

ENTITY_REGISTRY_NUMBER_SQL = """
WITH p AS (
  SELECT id, registry_id, TRY_CAST(nullif(regexp_extract(registry_id, 'E([0-9]+)', 1), '') AS INTEGER) AS parsed_number,
         entity_number
  FROM entity
)
SELECT id, registry_id, parsed_number, entity_number, parsed_number = entity_number AS agrees FROM p
"""

COMMON_LIGHT_CHAIN_USAGE_SQL = """
SELECT vl, count(*) AS entities, list_sort(list(registry_id)) AS entity_ids,
       vl IN (SELECT id FROM variable_chain) AS chain_found
FROM entity WHERE archived = false AND vl IS NOT NULL
GROUP BY vl HAVING count(*) >= 2
"""

CDR3_SHARED_SEQUENCES_SQL = """
SELECT cdr3, count(DISTINCT id) AS chains, list_sort(list(DISTINCT id)) AS chain_ids
FROM variable_chain WHERE cdr3 IS NOT NULL
GROUP BY cdr3 HAVING count(DISTINCT id) >= 2
"""

CDR3_NEAR_DUPLICATES_SQL = """
SELECT a.id AS chain_a, b.id AS chain_b, a.cdr3 AS cdr3_a, b.cdr3 AS cdr3_b,
       CAST(hamming(a.cdr3, b.cdr3) AS INTEGER) AS mismatches
FROM variable_chain a JOIN variable_chain b
  ON a.id < b.id AND length(a.cdr3) = length(b.cdr3)
WHERE a.cdr3 IS NOT NULL AND b.cdr3 IS NOT NULL AND hamming(a.cdr3, b.cdr3) <= 1
"""

BINDER_FAMILIES_SQL = """
WITH RECURSIVE edges AS (
  SELECT a.id AS src, b.id AS dst FROM entity a JOIN entity b ON a.vh = b.vh OR a.vl = b.vl
  UNION SELECT id, id FROM entity
),
reach(src, dst) AS (
  SELECT src, dst FROM edges
  UNION
  SELECT r.src, e.dst FROM reach r JOIN edges e ON e.src = r.dst
),
fam AS (SELECT src AS entity_id, min(dst) AS family_id FROM reach GROUP BY src)
SELECT entity_id, family_id, count(*) OVER (PARTITION BY family_id) AS family_size FROM fam
"""

LOT_LINEAGE_ROOT_SQL = """
WITH RECURSIVE walk(id, cur, depth, path) AS (
  SELECT id, id, 0, [id] FROM final_product
  UNION ALL
  SELECT w.id, p.id, w.depth + 1, list_append(w.path, p.id)
  FROM walk w
  JOIN final_product c ON c.id = w.cur
  JOIN final_product p ON p.id = c.parent_product_id
  WHERE NOT list_contains(w.path, p.id)
),
last AS (SELECT id, arg_max(cur, depth) AS last_node, max(depth) AS depth FROM walk GROUP BY id)
SELECT l.id,
       CASE WHEN pr.id IS NULL THEN l.last_node END AS root_id,
       CAST(CASE WHEN pr.id IS NULL THEN l.depth END AS INTEGER) AS depth,
       (c.parent_product_id IS NOT NULL AND pr.id IS NULL) AS dangling
FROM last l
JOIN final_product c ON c.id = l.last_node
LEFT JOIN final_product pr ON pr.id = c.parent_product_id
"""
