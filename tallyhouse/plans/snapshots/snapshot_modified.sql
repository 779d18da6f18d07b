-- Lines of the wide table whose numbers changed in the last pack.
WITH new_rows AS (
    SELECT * FROM fact_wide WHERE id_pack = (SELECT max(id_pack) FROM fact_wide)
),
old_rows AS (
    SELECT * FROM fact_wide
    WHERE id_pack = (
        SELECT max(id_pack) FROM fact_wide WHERE id_pack < (SELECT max(id_pack) FROM fact_wide)
    )
),
numbers AS (
    SELECT id_fact, sub_no, col_name, o.cell AS old_cell, n.cell AS new_cell
    FROM (FROM old_rows UNPIVOT INCLUDE NULLS (cell FOR col_name IN (COLUMNS('col_n')))) o
    JOIN (FROM new_rows UNPIVOT INCLUDE NULLS (cell FOR col_name IN (COLUMNS('col_n')))) n
        USING (id_fact, sub_no, col_name)
    WHERE o.cell IS DISTINCT FROM n.cell
)
SELECT id_fact, sub_no, 1 AS status, string_agg(col_name, ',' ORDER BY col_name) AS changed_columns
FROM numbers
GROUP BY id_fact, sub_no
