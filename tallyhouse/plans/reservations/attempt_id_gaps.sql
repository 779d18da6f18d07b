-- Runs of ids that are missing from the audit log.
SELECT
    attempt_id AS after_id,
    lead(attempt_id) OVER by_id AS before_id,
    before_id - after_id - 1 AS missing,
    attempt_at AS after_at,
    lead(attempt_at) OVER by_id AS before_at
FROM res_attempt
WINDOW by_id AS (ORDER BY attempt_id)
QUALIFY missing > 0
