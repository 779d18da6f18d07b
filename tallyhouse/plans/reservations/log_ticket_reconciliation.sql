-- Tickets on which the log's last word and the ticket table disagree.
WITH last_word AS (
    SELECT pool_id, pesel, idr, attempt_id, error_msg IS NULL AS granted
    FROM res_attempt
    WHERE status = 0 AND pesel IS NOT NULL AND idr IS NOT NULL
    QUALIFY attempt_id = max(attempt_id) OVER (PARTITION BY pool_id, pesel, idr)
)
SELECT pool_id, pesel, idr, 'ticket_missing' AS finding, attempt_id AS last_attempt_id
FROM last_word ANTI JOIN res_reservation USING (pool_id, pesel, idr)
WHERE granted
UNION ALL
SELECT pool_id, pesel, idr, 'still_held', attempt_id
FROM last_word SEMI JOIN res_reservation USING (pool_id, pesel, idr)
WHERE NOT granted
UNION ALL
SELECT pool_id, pesel, idr, 'never_logged', NULL
FROM res_reservation ANTI JOIN last_word USING (pool_id, pesel, idr)
