-- Cells that moved between null and their placeholder.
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
flagged AS (
    SELECT
        *,
        (old_v1 IS NULL) <> (new_v1 IS NULL)
            AND coalesce(old_v1, new_v1) = '#NULL#' AS v1_hidden,
        (old_n1 IS NULL) <> (new_n1 IS NULL)
            AND coalesce(old_n1, new_n1) = -999999999999 AS n1_hidden,
        (old_d1 IS NULL) <> (new_d1 IS NULL)
            AND coalesce(old_d1, new_d1) = TIMESTAMP '1900-01-01' AS d1_hidden,
        v1_differs = v1_hidden AND n1_differs = n1_hidden AND d1_differs = d1_hidden AS fact_missed
    FROM pairs
    WHERE in_old AND in_new
)
SELECT id_pack, old_pack, id_fact, 'COL_V1' AS col_name, new_v1 IS NULL AS now_null, fact_missed
FROM flagged WHERE v1_hidden
UNION ALL
SELECT id_pack, old_pack, id_fact, 'COL_N1', new_n1 IS NULL, fact_missed
FROM flagged WHERE n1_hidden
UNION ALL
SELECT id_pack, old_pack, id_fact, 'COL_D1', new_d1 IS NULL, fact_missed
FROM flagged WHERE d1_hidden
