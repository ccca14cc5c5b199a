"""Reference SQL (DuckDB dialect) for the molecule reports, used as test oracles."""

from lablens.plans.composition_sql import ids_of

BINDER_TARGET_CONFLICTS_SQL = """
WITH binders AS (
  SELECT e.id, v.cdr3, upper(v.cdr3) AS text, e.bispecific_target_descriptive_naming AS naming,
    list_filter(list_transform(string_split(lower(e.bispecific_target_descriptive_naming), ' x '), lambda t: trim(t, ' ')), lambda t: t <> '')
      AS names
  FROM entity e JOIN variable_chain v ON e.vh = v.id
  WHERE e.archived = false AND v.archived = false AND v.cdr3 <> ''
)
SELECT a.id AS binder_a, b.id AS binder_b, levenshtein(a.text, b.text)::INT AS edits, a.cdr3 AS cdr3_a, b.cdr3 AS cdr3_b,
  a.naming AS targets_a, b.naming AS targets_b
FROM binders a JOIN binders b ON a.id < b.id
WHERE len(a.names) > 0 AND len(b.names) > 0 AND NOT list_has_any(a.names, b.names)
  AND abs(length(a.text) - length(b.text)) <= 2 AND levenshtein(a.text, b.text) <= 2
"""

CDR_PLACEMENT_SQL = """
WITH chains AS (
  SELECT id, amino_acids, upper(amino_acids) AS text, upper(cdr1) AS c1, upper(cdr2) AS c2, upper(cdr3) AS c3 FROM variable_chain
),
p1 AS (SELECT *, unnest(range(1, length(text) + 1)) AS s1 FROM chains WHERE least(length(text), length(c1), length(c2), length(c3)) > 0),
f1 AS (SELECT * FROM p1 WHERE substr(text, s1, length(c1)) = c1),
p2 AS (SELECT *, unnest(range(s1 + length(c1), length(text) + 1)) AS s2 FROM f1),
f2 AS (SELECT * FROM p2 WHERE substr(text, s2, length(c2)) = c2),
p3 AS (SELECT *, unnest(range(s2 + length(c2), length(text) + 1)) AS s3 FROM f2),
placed AS (
  SELECT id, count(*) AS n, min(s1) AS s1, min(s2) AS s2, min(s3) AS s3 FROM p3 WHERE substr(text, s3, length(c3)) = c3 GROUP BY id
)
SELECT c.id AS chain_id,
  CASE WHEN coalesce(length(text), 0) = 0 OR coalesce(length(c1), 0) = 0 OR coalesce(length(c2), 0) = 0 OR coalesce(length(c3), 0) = 0
    THEN 'incomplete' WHEN p.n IS NULL THEN 'wrong' WHEN p.n > 1 THEN 'ambiguous' ELSE 'ok' END AS status,
  CASE WHEN p.n = 1 THEN s1::INT END AS cdr1_start, CASE WHEN p.n = 1 THEN s2::INT END AS cdr2_start,
  CASE WHEN p.n = 1 THEN s3::INT END AS cdr3_start,
  CASE WHEN p.n = 1 THEN [substr(amino_acids, 1, s1 - 1), substr(amino_acids, s1 + length(c1), s2 - s1 - length(c1)),
    substr(amino_acids, s2 + length(c2), s3 - s2 - length(c2)), substr(amino_acids, s3 + length(c3))] END AS frameworks
FROM chains c LEFT JOIN placed p USING (id)
"""

REPEATED_MOLECULES_SQL = f"""
WITH dna AS (
  SELECT id, list_sort(list_distinct({ids_of('part_subsequences')})) AS parts,
    list_sort(list_distinct({ids_of('variable_chain_dna_subsequences')})) AS chains FROM expression_dna
),
made AS (SELECT id, created_at, unnest({ids_of('expression_dnas')}) AS dna_id FROM source_process),
molecules AS (
  SELECT m.id, any_value(m.created_at) AS created_at, list_sort(list(DISTINCT [parts::VARCHAR, chains::VARCHAR])) AS molecule
  FROM made m LEFT JOIN dna d ON d.id = m.dna_id
  GROUP BY m.id HAVING bool_and(parts IS NOT NULL AND chains IS NOT NULL)
)
SELECT id AS process_id, min(id) OVER w AS molecule_id, count(*) OVER w AS processes, min(created_at) OVER w AS first_made_at
FROM molecules WINDOW w AS (PARTITION BY molecule)
"""

FREQUENT_PART_SETS_SQL = f"""
WITH RECURSIVE held AS (
  SELECT DISTINCT id AS dna, unnest({ids_of('part_subsequences')}) AS part FROM expression_dna
),
total AS (SELECT count(DISTINCT dna) AS n FROM held),
subsets AS (
  SELECT dna, [part] AS parts FROM held
  UNION ALL
  SELECT s.dna, list_append(s.parts, h.part) FROM subsets s JOIN held h ON h.dna = s.dna AND h.part > s.parts[-1]
),
counted AS (SELECT parts, count(*) AS constructs FROM subsets GROUP BY parts HAVING count(*) >= ceil(0.01 * (SELECT n FROM total))),
alone AS (SELECT part, count(*) / (SELECT n FROM total) AS share FROM held GROUP BY part),
members AS (SELECT parts, constructs, unnest(parts) AS part FROM counted)
SELECT parts, list(p.descriptive_name ORDER BY part) AS names, constructs, constructs / (SELECT n FROM total) AS share,
  constructs / (SELECT n FROM total) / product(alone.share) AS lift
FROM members JOIN alone USING (part) LEFT JOIN dna_part p ON p.id = part
GROUP BY parts, constructs
"""
