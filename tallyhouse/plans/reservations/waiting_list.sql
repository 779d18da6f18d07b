-- People whom a full pool refused, queued by first refusal.
WITH waiting AS (
    SELECT pool_id, pesel, min(attempt_id) AS first_attempt_id, count(*) AS refusals
    FROM res_attempt ANTI JOIN res_reservation USING (pool_id, pesel)
    WHERE status = 1 AND regexp_full_match(pesel, '[0-9]{11}')
    GROUP BY pool_id, pesel
)
SELECT
    pool_id, pesel, first_attempt_id, refusals,
    row_number() OVER (PARTITION BY pool_id ORDER BY first_attempt_id) AS queue_no,
    queue_no <= max_reservations - current_reservations AS offered
FROM waiting JOIN res_config USING (pool_id)
