-- The monthly report, fully rebuilt over the sales after the pending changes.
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
),
months AS (
    SELECT range AS first_day, strftime(range, '%Y-%m') AS year_month
    FROM range(TIMESTAMP '2024-11-01', TIMESTAMP '2025-11-01', INTERVAL 1 MONTH)
),
grid AS (
    SELECT id AS employee_id, imie AS first_name, nazwisko AS last_name, months.*
    FROM pracownicy, months
)
SELECT
    employee_id, year_month,
    count(s.id) AS sale_count,
    coalesce(sum(wartosc), 0)::DECIMAL(28, 2) AS total_amount,
    if(sale_count = 0, 0, sum(wartosc)::DOUBLE / count(wartosc)) AS avg_amount,
    coalesce(max(wartosc), 0) AS max_amount
FROM grid LEFT JOIN merged s ON prac_id = employee_id AND strftime(dt, '%Y-%m') = year_month
GROUP BY employee_id, year_month
