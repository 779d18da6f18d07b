-- Lines of each pending feed that a load would refuse, by reason.
WITH typed AS (
    SELECT
        line_no,
        id_fact,
        nullif(col_v1, '') AS v1,
        CASE WHEN regexp_full_match(col_n1, '-?[0-9]{1,28}([.][0-9]{1,10})?')
            THEN try_cast(col_n1 AS DECIMAL(38, 10)) END AS n1,
        CASE
            WHEN col_d1 LIKE '0000%' THEN NULL
            WHEN strftime(try_cast(col_d1 AS TIMESTAMP), '%Y-%m-%d %H:%M:%S')
                IN (col_d1, col_d1 || ' 00:00:00') AND length(col_d1) IN (10, 19)
            THEN try_cast(col_d1 AS TIMESTAMP) END AS d1,
        (coalesce(col_n1, '') <> '' AND n1 IS NULL)::INTEGER
            + (coalesce(col_d1, '') <> '' AND d1 IS NULL)::INTEGER AS bad_values
    FROM fact_feed
),
faults (table_name, id, line_no, fault) AS (
    SELECT 'fact_feed', f.id_fact, line_no, CASE
        WHEN f.id_fact IS NULL THEN 'missing_id'
        WHEN length(v1) > 100 THEN 'text_too_long'
        WHEN col_n1 <> '' AND n1 IS NULL THEN 'invalid_number'
        WHEN col_d1 <> '' AND d1 IS NULL THEN 'invalid_time' END
    FROM fact_feed f JOIN typed USING (line_no)
    UNION ALL
    SELECT 'pracownicy_feed', id, line_no, CASE
        WHEN id IS NULL THEN 'missing_id'
        WHEN length(imie) > 50 OR length(nazwisko) > 50 THEN 'name_too_long'
        WHEN reg_id NOT IN (SELECT id FROM regiony) THEN 'unknown_region' END
    FROM pracownicy_feed
    UNION ALL
    SELECT DISTINCT 'sprzedaz_feed', change_seq, change_seq, CASE
        WHEN id IS NULL THEN 'missing_id'
        WHEN coalesce(op, '') NOT IN ('upsert', 'delete') THEN 'unknown_operation'
        WHEN op = 'upsert' AND prac_id NOT IN (SELECT id FROM pracownicy)
            THEN 'unknown_employee' END
    FROM sprzedaz_feed
),
reasons AS (
    SELECT table_name, CASE
        WHEN fault IS NOT NULL THEN fault
        WHEN line_no > min(line_no) OVER (PARTITION BY table_name, id, fault) THEN 'duplicate_key'
        END AS reason
    FROM faults
)
SELECT table_name, reason, count(*) AS row_count
FROM reasons
WHERE reason IS NOT NULL
GROUP BY table_name, reason
