-- Facts that the last pack adds.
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
SELECT id_fact, 2 AS status, col_v1, col_n1, col_d1
FROM new_rows
WHERE id_fact NOT IN (SELECT id_fact FROM old_rows)
