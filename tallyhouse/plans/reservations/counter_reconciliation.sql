-- Pools whose counter or limit disagrees with their tickets.
SELECT
    pool_id,
    max_reservations,
    current_reservations AS stored_counter,
    count(idr) AS tickets,
    current_reservations - count(idr) AS drift,
    count(idr) > max_reservations AS overbooked
FROM res_config FULL JOIN res_reservation USING (pool_id)
GROUP BY pool_id, max_reservations, current_reservations
HAVING max_reservations IS NULL OR drift <> 0 OR overbooked
