-- The last values and the change count of every fact ever seen.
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
),
changes AS (
    SELECT
        id_fact,
        min(id_pack) AS first_pack,
        max(id_pack) AS last_change_pack,
        count(*) AS change_count
    FROM pairs
    WHERE in_old <> in_new OR v1_differs OR n1_differs OR d1_differs
    GROUP BY id_fact
)
SELECT
    id_fact, col_v1, col_n1, col_d1,
    id_pack < (SELECT max(id_pack) FROM steps) AS is_deleted,
    first_pack, last_change_pack, change_count
FROM fact_history JOIN changes USING (id_fact)
QUALIFY id_pack = max(id_pack) OVER (PARTITION BY id_fact)
