-- The raw fact feed, typed, with a count of unreadable values per line.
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
)
SELECT
    line_no, id_fact, v1 AS col_v1, n1 AS col_n1, d1 AS col_d1,
    TIMESTAMP '2025-11-15' AS loaded_at,
    bad_values
FROM typed
