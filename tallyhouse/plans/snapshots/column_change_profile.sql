-- How often each column of the wide table changes from pack to pack.
WITH steps AS (
    SELECT id_pack, lag(id_pack) OVER (ORDER BY id_pack) AS old_pack
    FROM (SELECT DISTINCT id_pack FROM fact_wide)
)
SELECT
    s.id_pack,
    col_name,
    count(o.id_fact) AS compared_rows,
    count(o.id_fact) FILTER (differs) AS changed_rows,
    count(o.id_fact) FILTER (differs AND was_null) AS filled_rows,
    count(o.id_fact) FILTER (differs AND now_null) AS blanked_rows
FROM steps s
JOIN fact_wide n ON n.id_pack = s.id_pack
LEFT JOIN fact_wide o ON o.id_pack = s.old_pack AND o.id_fact = n.id_fact AND o.sub_no = n.sub_no
JOIN LATERAL (VALUES
    ('COL_V1', o.col_v1 IS DISTINCT FROM n.col_v1, o.col_v1 IS NULL, n.col_v1 IS NULL),
    ('COL_V2', o.col_v2 IS DISTINCT FROM n.col_v2, o.col_v2 IS NULL, n.col_v2 IS NULL),
    ('COL_V3', o.col_v3 IS DISTINCT FROM n.col_v3, o.col_v3 IS NULL, n.col_v3 IS NULL),
    ('COL_V4', o.col_v4 IS DISTINCT FROM n.col_v4, o.col_v4 IS NULL, n.col_v4 IS NULL),
    ('COL_V5', o.col_v5 IS DISTINCT FROM n.col_v5, o.col_v5 IS NULL, n.col_v5 IS NULL),
    ('COL_V6', o.col_v6 IS DISTINCT FROM n.col_v6, o.col_v6 IS NULL, n.col_v6 IS NULL),
    ('COL_V7', o.col_v7 IS DISTINCT FROM n.col_v7, o.col_v7 IS NULL, n.col_v7 IS NULL),
    ('COL_V8', o.col_v8 IS DISTINCT FROM n.col_v8, o.col_v8 IS NULL, n.col_v8 IS NULL),
    ('COL_N1', o.col_n1 IS DISTINCT FROM n.col_n1, o.col_n1 IS NULL, n.col_n1 IS NULL),
    ('COL_N2', o.col_n2 IS DISTINCT FROM n.col_n2, o.col_n2 IS NULL, n.col_n2 IS NULL),
    ('COL_N3', o.col_n3 IS DISTINCT FROM n.col_n3, o.col_n3 IS NULL, n.col_n3 IS NULL),
    ('COL_N4', o.col_n4 IS DISTINCT FROM n.col_n4, o.col_n4 IS NULL, n.col_n4 IS NULL),
    ('COL_N5', o.col_n5 IS DISTINCT FROM n.col_n5, o.col_n5 IS NULL, n.col_n5 IS NULL),
    ('COL_N6', o.col_n6 IS DISTINCT FROM n.col_n6, o.col_n6 IS NULL, n.col_n6 IS NULL),
    ('COL_N7', o.col_n7 IS DISTINCT FROM n.col_n7, o.col_n7 IS NULL, n.col_n7 IS NULL),
    ('COL_N8', o.col_n8 IS DISTINCT FROM n.col_n8, o.col_n8 IS NULL, n.col_n8 IS NULL),
    ('COL_D1', o.col_d1 IS DISTINCT FROM n.col_d1, o.col_d1 IS NULL, n.col_d1 IS NULL),
    ('COL_D2', o.col_d2 IS DISTINCT FROM n.col_d2, o.col_d2 IS NULL, n.col_d2 IS NULL),
    ('COL_D3', o.col_d3 IS DISTINCT FROM n.col_d3, o.col_d3 IS NULL, n.col_d3 IS NULL),
    ('COL_D4', o.col_d4 IS DISTINCT FROM n.col_d4, o.col_d4 IS NULL, n.col_d4 IS NULL),
    ('COL_F1', o.col_f1 IS DISTINCT FROM n.col_f1, o.col_f1 IS NULL, n.col_f1 IS NULL),
    ('COL_B1', o.col_b1 IS DISTINCT FROM n.col_b1, o.col_b1 IS NULL, n.col_b1 IS NULL),
    ('COL_A1', o.col_a1 IS DISTINCT FROM n.col_a1, o.col_a1 IS NULL, n.col_a1 IS NULL),
    ('COL_S1', o.col_s1 IS DISTINCT FROM n.col_s1, o.col_s1 IS NULL, n.col_s1 IS NULL)
) cells (col_name, differs, was_null, now_null) ON true
WHERE s.old_pack IS NOT NULL
GROUP BY s.id_pack, col_name
