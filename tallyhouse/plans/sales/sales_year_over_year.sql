-- Monthly totals against the month before and the same month a year earlier.
WITH months AS (
    SELECT range AS first_day, strftime(range, '%Y-%m') AS year_month
    FROM range(TIMESTAMP '2024-11-01', TIMESTAMP '2025-11-01', INTERVAL 1 MONTH)
),
grid AS (
    SELECT id AS employee_id, imie AS first_name, nazwisko AS last_name, months.*
    FROM pracownicy, months
),
aged AS (
    SELECT employee_id, year_month, wartosc, date_diff('month', dt, first_day) AS age
    FROM grid LEFT JOIN sprzedaz ON prac_id = employee_id
)
SELECT
    employee_id,
    year_month,
    coalesce(sum(wartosc) FILTER (age = 0), 0)::DECIMAL(28, 2) AS total_amount,
    coalesce(sum(wartosc) FILTER (age = 1), 0)::DECIMAL(28, 2) AS previous_month_total,
    coalesce(sum(wartosc) FILTER (age = 12), 0)::DECIMAL(28, 2) AS previous_year_total,
    (total_amount - previous_year_total)::DOUBLE / nullif(abs(previous_year_total), 0)::DOUBLE
        AS year_growth
FROM aged
GROUP BY employee_id, year_month
