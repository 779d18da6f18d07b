-- Cancels applied to the stored tickets.
WITH calls AS (
    SELECT DISTINCT request_seq, pool_id, nullif(pesel, '') AS pesel, nullif(idr, '') AS idr
    FROM res_request
    WHERE op = 'cancel'
)
SELECT
    request_seq, c.pool_id, c.pesel, c.idr,
    CASE
        WHEN NOT regexp_full_match(c.pesel, '[0-9]{11}') THEN 2
        WHEN p.pool_id IS NULL THEN 9
        WHEN t.idr IS NULL OR request_seq > min(request_seq) OVER (PARTITION BY t.idr) THEN 4
        ELSE 0
    END AS status
FROM calls c
LEFT JOIN res_config p ON p.pool_id = c.pool_id
LEFT JOIN res_reservation t ON t.pool_id = c.pool_id AND t.pesel = c.pesel AND t.idr = c.idr
