-- Runs of consecutive months in which an employee sold nothing.
WITH months AS (
    SELECT range AS first_day, strftime(range, '%Y-%m') AS year_month
    FROM range(TIMESTAMP '2024-11-01', TIMESTAMP '2025-11-01', INTERVAL 1 MONTH)
),
grid AS (
    SELECT id AS employee_id, imie AS first_name, nazwisko AS last_name, months.*
    FROM pracownicy, months
),
idle AS (
    SELECT
        *,
        year(first_day) * 12 + month(first_day)
            - row_number() OVER (PARTITION BY employee_id ORDER BY first_day) AS streak
    FROM grid ANTI JOIN sprzedaz ON prac_id = employee_id AND strftime(dt, '%Y-%m') = year_month
)
SELECT
    employee_id,
    min(year_month) AS first_month,
    max(year_month) AS last_month,
    count(*)::INTEGER AS idle_months,
    last_month = '2025-10' AS ongoing
FROM idle
GROUP BY employee_id, streak
