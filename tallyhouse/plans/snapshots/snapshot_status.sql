-- Changed lines between the last two packs of the wide table.
WITH new_rows AS (
    SELECT * FROM fact_wide WHERE id_pack = (SELECT max(id_pack) FROM fact_wide)
),
old_rows AS (
    SELECT * FROM fact_wide
    WHERE id_pack = (
        SELECT max(id_pack) FROM fact_wide WHERE id_pack < (SELECT max(id_pack) FROM fact_wide)
    )
),
changed AS (
    (SELECT * EXCLUDE (id_pack) FROM new_rows EXCEPT SELECT * EXCLUDE (id_pack) FROM old_rows)
    UNION ALL
    (SELECT * EXCLUDE (id_pack) FROM old_rows EXCEPT SELECT * EXCLUDE (id_pack) FROM new_rows)
)
SELECT DISTINCT
    id_fact,
    sub_no,
    CASE WHEN o.id_pack IS NULL THEN 2 WHEN n.id_pack IS NULL THEN 3 ELSE 1 END AS status
FROM changed
LEFT JOIN old_rows o USING (id_fact, sub_no)
LEFT JOIN new_rows n USING (id_fact, sub_no)
