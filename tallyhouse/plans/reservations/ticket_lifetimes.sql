-- Each grant with the next release of the same ticket.
WITH grants AS (
    SELECT * FROM res_attempt WHERE status = 0 AND error_msg IS NULL
),
releases AS (
    SELECT * FROM res_attempt WHERE status = 0 AND error_msg IS NOT NULL
)
SELECT
    g.attempt_id AS grant_id, g.pool_id, g.pesel, g.idr, g.attempt_at AS granted_at,
    r.attempt_id AS release_id, r.attempt_at AS released_at,
    date_diff('second', g.attempt_at, r.attempt_at) AS held_seconds
FROM grants g
LEFT JOIN releases r
    ON r.pool_id = g.pool_id AND r.pesel = g.pesel AND r.idr = g.idr AND r.attempt_id > g.attempt_id
QUALIFY row_number() OVER (PARTITION BY g.attempt_id ORDER BY r.attempt_id) = 1
