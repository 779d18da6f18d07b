-- Changed facts between the last two packs, with each placeholder taken as null.
WITH new_rows AS (
    SELECT * FROM fact_history WHERE id_pack = (SELECT max(id_pack) FROM fact_history)
),
old_rows AS (
    SELECT * FROM fact_history
    WHERE id_pack = (
        SELECT max(id_pack) FROM fact_history
        WHERE id_pack < (SELECT max(id_pack) FROM fact_history)
    )
),
contents AS (
    SELECT
        id_fact,
        is_new,
        struct_pack(
            v1 := nullif(col_v1, '#NULL#'),
            n1 := nullif(col_n1, -999999999999),
            d1 := nullif(col_d1, TIMESTAMP '1900-01-01')
        ) AS content
    FROM (SELECT *, false AS is_new FROM old_rows UNION ALL SELECT *, true FROM new_rows)
)
SELECT id_fact, CASE WHEN count(*) = 2 THEN 1 WHEN bool_or(is_new) THEN 2 ELSE 3 END AS status
FROM contents
GROUP BY id_fact
HAVING count(DISTINCT content) = count(*)
