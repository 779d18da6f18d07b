-- Each employee's rolling twelve-month figures at the last twelve month ends.
WITH months AS (
    SELECT range AS first_day, strftime(range, '%Y-%m') AS year_month
    FROM range(TIMESTAMP '2024-11-01', TIMESTAMP '2025-11-01', INTERVAL 1 MONTH)
),
grid AS (
    SELECT id AS employee_id, imie AS first_name, nazwisko AS last_name, months.*
    FROM pracownicy, months
)
SELECT
    employee_id,
    year_month,
    count(id) AS sale_count,
    count(DISTINCT month(dt))::INTEGER AS active_months,
    coalesce(sum(wartosc), 0)::DECIMAL(28, 2) AS total_amount,
    coalesce(max(wartosc), 0) AS max_amount
FROM grid
LEFT JOIN sprzedaz ON prac_id = employee_id AND date_diff('month', dt, first_day) BETWEEN 0 AND 11
GROUP BY employee_id, year_month
