-- All reserves admitted to one empty event with the first pool's limit.
WITH calls AS (
    SELECT DISTINCT request_seq, pool_id, nullif(pesel, '') AS pesel, nullif(idr, '') AS idr
    FROM res_request
    WHERE op = 'reserve'
),
marked AS (
    SELECT
        *,
        regexp_full_match(pesel, '[0-9]{11}')
            AND request_seq = min(request_seq) OVER (PARTITION BY pesel) AS newcomer
    FROM calls
),
decided AS (
    SELECT
        *,
        CASE
            WHEN NOT regexp_full_match(pesel, '[0-9]{11}') THEN 2
            WHEN count(*) FILTER (newcomer) OVER earlier
                >= (SELECT coalesce(arg_min(max_reservations, pool_id), 0) FROM res_config) THEN 1
            WHEN pesel IS NULL THEN 9
            WHEN newcomer THEN 0
            ELSE 3
        END AS status
    FROM marked
    WINDOW earlier AS (ORDER BY request_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT request_seq, pesel, status, CASE WHEN status = 0 THEN idr END AS idr
FROM decided
