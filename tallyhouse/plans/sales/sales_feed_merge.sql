-- The sales table after the pending changes.
WITH winners AS (
    SELECT *
    FROM sprzedaz_feed
    WHERE id IS NOT NULL AND (
        op = 'delete'
        OR op = 'upsert' AND (prac_id IS NULL OR prac_id IN (SELECT id FROM pracownicy))
    )
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY change_seq DESC) = 1
),
merged AS (
    SELECT id, dt, prac_id, wartosc, change_seq AS last_change_seq FROM winners WHERE op = 'upsert'
    UNION ALL
    SELECT *, NULL FROM sprzedaz ANTI JOIN winners USING (id)
)
SELECT id, dt, prac_id, wartosc FROM merged
