-- How new, deleted and modified facts explain each pack's total.
WITH steps AS (
    SELECT id_pack, lag(id_pack) OVER (ORDER BY id_pack) AS old_pack
    FROM (SELECT DISTINCT id_pack FROM fact_history)
),
pairs AS (
    SELECT
        s.id_pack, s.old_pack, ids.id_fact,
        o.id_fact IS NOT NULL AS in_old, n.id_fact IS NOT NULL AS in_new,
        o.col_v1 AS old_v1, o.col_n1 AS old_n1, o.col_d1 AS old_d1,
        n.col_v1 AS new_v1, n.col_n1 AS new_n1, n.col_d1 AS new_d1,
        o.col_v1 IS DISTINCT FROM n.col_v1 AS v1_differs,
        o.col_n1 IS DISTINCT FROM n.col_n1 AS n1_differs,
        o.col_d1 IS DISTINCT FROM n.col_d1 AS d1_differs
    FROM steps s
    JOIN LATERAL (
        SELECT DISTINCT id_fact FROM fact_history f WHERE f.id_pack IN (s.id_pack, s.old_pack)
    ) ids ON true
    LEFT JOIN fact_history o ON o.id_pack = s.old_pack AND o.id_fact = ids.id_fact
    LEFT JOIN fact_history n ON n.id_pack = s.id_pack AND n.id_fact = ids.id_fact
)
SELECT
    id_pack,
    old_pack,
    count(*) FILTER (NOT in_old) AS new_facts,
    count(*) FILTER (NOT in_new) AS deleted_facts,
    count(*) FILTER (in_old AND in_new AND (v1_differs OR n1_differs OR d1_differs))
        AS modified_facts,
    count(*) - new_facts - deleted_facts - modified_facts AS unchanged_facts,
    coalesce(sum(old_n1), 0) AS old_total,
    coalesce(sum(new_n1) FILTER (NOT in_old), 0) AS added_amount,
    coalesce(sum(old_n1) FILTER (NOT in_new), 0) AS removed_amount,
    coalesce(sum(coalesce(new_n1, 0) - coalesce(old_n1, 0)) FILTER (in_old AND in_new), 0)
        AS changed_amount,
    coalesce(sum(new_n1), 0) AS new_total
FROM pairs
WHERE old_pack IS NOT NULL
GROUP BY id_pack, old_pack
