-- Grants after which a person held several tickets to one pool.
WITH grants AS (
    SELECT * FROM res_attempt WHERE status = 0 AND error_msg IS NULL
),
releases AS (
    SELECT * FROM res_attempt WHERE status = 0 AND error_msg IS NOT NULL
)
SELECT g.attempt_id, g.pool_id, g.pesel, count(*) AS tickets_held
FROM grants g
JOIN grants held ON held.pool_id = g.pool_id AND held.pesel = g.pesel
    AND held.attempt_id <= g.attempt_id
WHERE g.idr IS NOT NULL AND held.idr IS NOT NULL AND NOT EXISTS (
    FROM releases r
    WHERE r.pool_id = held.pool_id AND r.pesel = held.pesel AND r.idr = held.idr
        AND r.attempt_id BETWEEN held.attempt_id AND g.attempt_id
)
GROUP BY g.attempt_id, g.pool_id, g.pesel
HAVING count(*) > 1
