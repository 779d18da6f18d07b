-- Each pool's counter after every logged success, with its running peak.
WITH sums AS (
    SELECT
        *,
        sum(if(error_msg IS NULL, 1, -1)) OVER (PARTITION BY pool_id ORDER BY attempt_id) AS net
    FROM res_attempt
    WHERE status = 0
),
counters AS (
    SELECT
        attempt_id, pool_id, attempt_at,
        (net - least(0, min(net) OVER (PARTITION BY pool_id ORDER BY attempt_id)))::BIGINT
            AS occupancy
    FROM sums
)
SELECT *, max(occupancy) OVER (PARTITION BY pool_id ORDER BY attempt_id) AS peak_occupancy
FROM counters
