-- Renumbered facts, each traced back to its first id.
WITH RECURSIVE steps AS (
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
),
unmatched AS (
    SELECT
        id_pack, id_fact, in_new,
        coalesce(old_v1, new_v1) AS v1,
        coalesce(old_n1, new_n1) AS n1,
        coalesce(old_d1, new_d1) AS d1
    FROM pairs
    WHERE in_old <> in_new AND (v1_differs OR n1_differs OR d1_differs)
    QUALIFY count(*) OVER (PARTITION BY id_pack, v1, n1, d1) = 2
),
moves AS (
    SELECT n.id_pack, n.id_fact, o.id_fact AS previous_id
    FROM unmatched n
    JOIN unmatched o ON o.id_pack = n.id_pack
        AND o.v1 IS NOT DISTINCT FROM n.v1
        AND o.n1 IS NOT DISTINCT FROM n.n1
        AND o.d1 IS NOT DISTINCT FROM n.d1
    WHERE n.in_new AND NOT o.in_new
),
walk AS (
    SELECT *, previous_id AS origin_id, 1 AS hops, id_pack AS reached FROM moves
    UNION ALL
    SELECT w.id_pack, w.id_fact, w.previous_id, m.previous_id, w.hops + 1, m.id_pack
    FROM walk w JOIN moves m ON m.id_fact = w.origin_id AND m.id_pack < w.reached
    QUALIFY m.id_pack = max(m.id_pack) OVER (PARTITION BY w.id_pack, w.id_fact)
)
SELECT id_pack, id_fact, previous_id, arg_max(origin_id, hops) AS origin_id, max(hops) AS hops
FROM walk
GROUP BY id_pack, id_fact, previous_id
