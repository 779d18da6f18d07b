-- What each pool holds after the first one is reopened.
WITH kept AS (
    SELECT * FROM res_config WHERE pool_id > (SELECT min(pool_id) FROM res_config)
)
SELECT
    p.pool_id,
    p.max_reservations,
    coalesce(kept.current_reservations, 0) AS current_reservations,
    (SELECT count(*) FROM res_reservation t WHERE t.pool_id = kept.pool_id) AS tickets,
    (SELECT count(*) FROM res_attempt a WHERE a.pool_id = kept.pool_id) AS attempts
FROM res_config p LEFT JOIN kept ON kept.pool_id = p.pool_id
