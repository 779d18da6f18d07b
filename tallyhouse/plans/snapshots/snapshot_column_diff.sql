-- Text, number and time cells of the wide table that the last pack changed.
WITH new_rows AS (
    SELECT * FROM fact_wide WHERE id_pack = (SELECT max(id_pack) FROM fact_wide)
),
old_rows AS (
    SELECT * FROM fact_wide
    WHERE id_pack = (
        SELECT max(id_pack) FROM fact_wide WHERE id_pack < (SELECT max(id_pack) FROM fact_wide)
    )
),
texts AS (
    SELECT id_fact, sub_no, col_name, o.cell AS old_cell, n.cell AS new_cell
    FROM (FROM old_rows UNPIVOT INCLUDE NULLS (cell FOR col_name IN (COLUMNS('col_v')))) o
    JOIN (FROM new_rows UNPIVOT INCLUDE NULLS (cell FOR col_name IN (COLUMNS('col_v')))) n
        USING (id_fact, sub_no, col_name)
    WHERE o.cell IS DISTINCT FROM n.cell
),
numbers AS (
    SELECT id_fact, sub_no, col_name, o.cell AS old_cell, n.cell AS new_cell
    FROM (FROM old_rows UNPIVOT INCLUDE NULLS (cell FOR col_name IN (COLUMNS('col_n')))) o
    JOIN (FROM new_rows UNPIVOT INCLUDE NULLS (cell FOR col_name IN (COLUMNS('col_n')))) n
        USING (id_fact, sub_no, col_name)
    WHERE o.cell IS DISTINCT FROM n.cell
),
times AS (
    SELECT id_fact, sub_no, col_name, o.cell AS old_cell, n.cell AS new_cell
    FROM (FROM old_rows UNPIVOT INCLUDE NULLS (cell FOR col_name IN (COLUMNS('col_d')))) o
    JOIN (FROM new_rows UNPIVOT INCLUDE NULLS (cell FOR col_name IN (COLUMNS('col_d')))) n
        USING (id_fact, sub_no, col_name)
    WHERE o.cell IS DISTINCT FROM n.cell
)
SELECT
    id_fact, sub_no, upper(col_name) AS col_name, 'VARCHAR2' AS col_type,
    old_cell AS col_old_value,
    new_cell AS col_new_value
FROM texts
UNION ALL
SELECT
    id_fact, sub_no, upper(col_name), 'NUMBER',
    regexp_replace(rtrim(rtrim(old_cell::VARCHAR, '0'), '.'), '^(-?)0[.]', '\1.'),
    regexp_replace(rtrim(rtrim(new_cell::VARCHAR, '0'), '.'), '^(-?)0[.]', '\1.')
FROM numbers
UNION ALL
SELECT
    id_fact, sub_no, upper(col_name), 'DATE',
    strftime(old_cell, '%Y-%m-%d %H:%M:%S'),
    strftime(new_cell, '%Y-%m-%d %H:%M:%S')
FROM times
