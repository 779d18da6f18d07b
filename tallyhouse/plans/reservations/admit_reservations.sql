-- Reserves admitted first come, first served within each pool.
WITH calls AS (
    SELECT DISTINCT request_seq, pool_id, nullif(pesel, '') AS pesel, nullif(idr, '') AS idr
    FROM res_request
    WHERE op = 'reserve'
),
marked AS (
    SELECT
        *,
        regexp_full_match(pesel, '[0-9]{11}')
            AND request_seq = min(request_seq) OVER (PARTITION BY pool_id, pesel)
            AND NOT EXISTS (
                FROM res_reservation t WHERE t.pool_id = c.pool_id AND t.pesel = c.pesel
            ) AS newcomer
    FROM calls c
),
decided AS (
    SELECT
        *,
        CASE
            WHEN NOT regexp_full_match(pesel, '[0-9]{11}') THEN 2
            WHEN max_reservations IS NULL THEN 9
            WHEN current_reservations + count(*) FILTER (newcomer) OVER earlier >= max_reservations
                THEN 1
            WHEN pesel IS NULL THEN 9
            WHEN newcomer THEN 0
            ELSE 3
        END AS status
    FROM marked LEFT JOIN res_config USING (pool_id)
    WINDOW earlier AS (
        PARTITION BY pool_id ORDER BY request_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
SELECT request_seq, pool_id, pesel, status, CASE WHEN status = 0 THEN idr END AS idr
FROM decided
