-- Changed cells between the last two packs, with each placeholder taken as null.
WITH new_rows AS (
    SELECT * FROM fact_history WHERE id_pack = (SELECT max(id_pack) FROM fact_history)
),
old_rows AS (
    SELECT * FROM fact_history
    WHERE id_pack = (
        SELECT max(id_pack) FROM fact_history
        WHERE id_pack < (SELECT max(id_pack) FROM fact_history)
    )
)
SELECT
    id_fact, 'COL_V1' AS col_name, 'VARCHAR2' AS col_type,
    o.col_v1 AS col_old_value,
    n.col_v1 AS col_new_value
FROM old_rows o JOIN new_rows n USING (id_fact)
WHERE nullif(o.col_v1, '#NULL#')
    IS DISTINCT FROM nullif(n.col_v1, '#NULL#')
UNION ALL
SELECT
    id_fact, 'COL_N1', 'NUMBER',
    regexp_replace(rtrim(rtrim(o.col_n1::VARCHAR, '0'), '.'), '^(-?)0[.]', '\1.'),
    regexp_replace(rtrim(rtrim(n.col_n1::VARCHAR, '0'), '.'), '^(-?)0[.]', '\1.')
FROM old_rows o JOIN new_rows n USING (id_fact)
WHERE nullif(o.col_n1, -999999999999)
    IS DISTINCT FROM nullif(n.col_n1, -999999999999)
UNION ALL
SELECT
    id_fact, 'COL_D1', 'DATE',
    strftime(o.col_d1, '%Y-%m-%d %H:%M:%S'),
    strftime(n.col_d1, '%Y-%m-%d %H:%M:%S')
FROM old_rows o JOIN new_rows n USING (id_fact)
WHERE nullif(o.col_d1, TIMESTAMP '1900-01-01')
    IS DISTINCT FROM nullif(n.col_d1, TIMESTAMP '1900-01-01')
