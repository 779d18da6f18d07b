-- Facts that the last pack drops.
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
SELECT id_fact, 3 AS status, col_v1, col_n1, col_d1
FROM old_rows
WHERE id_fact NOT IN (SELECT id_fact FROM new_rows)
