-- Why each logged cancel that found no ticket failed.
WITH grants AS (
    SELECT * FROM res_attempt WHERE status = 0 AND error_msg IS NULL
),
releases AS (
    SELECT * FROM res_attempt WHERE status = 0 AND error_msg IS NOT NULL
),
matched AS (
    SELECT f.*, g.attempt_id AS grant_id, g.pool_id AS grant_pool, g.pesel AS grant_pesel
    FROM res_attempt f LEFT JOIN grants g ON g.idr = f.idr AND g.attempt_id < f.attempt_id
    WHERE f.status = 4
    QUALIFY row_number() OVER (PARTITION BY f.attempt_id ORDER BY g.attempt_id DESC) = 1
)
SELECT
    attempt_id,
    pool_id,
    grant_id,
    CASE
        WHEN coalesce(idr, '') = '' THEN 'no_token'
        WHEN grant_id IS NULL THEN 'unknown_token'
        WHEN grant_pool <> pool_id THEN 'wrong_pool'
        WHEN coalesce(grant_pesel <> pesel, true) THEN 'wrong_person'
        WHEN EXISTS (
            FROM releases r WHERE r.idr = m.idr AND r.attempt_id BETWEEN m.grant_id AND m.attempt_id
        ) THEN 'already_cancelled'
        ELSE 'unexplained'
    END AS cause
FROM matched m
