-- Sales figures per employee for each of the last twelve full months.
WITH months AS (
    SELECT range AS first_day, strftime(range, '%Y-%m') AS year_month
    FROM range(TIMESTAMP '2024-11-01', TIMESTAMP '2025-11-01', INTERVAL 1 MONTH)
),
grid AS (
    SELECT id AS employee_id, imie AS first_name, nazwisko AS last_name, months.*
    FROM pracownicy, months
)
SELECT
    employee_id, first_name, last_name, year_month,
    count(s.id) AS sale_count,
    coalesce(sum(wartosc), 0)::DECIMAL(28, 2) AS total_amount,
    if(sale_count = 0, 0, sum(wartosc)::DOUBLE / count(wartosc)) AS avg_amount,
    coalesce(max(wartosc), 0) AS max_amount
FROM grid LEFT JOIN sprzedaz s ON prac_id = employee_id AND strftime(dt, '%Y-%m') = year_month
GROUP BY employee_id, first_name, last_name, year_month
