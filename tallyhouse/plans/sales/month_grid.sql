-- Every employee with each of the last twelve full months.
WITH months AS (
    SELECT range AS first_day, strftime(range, '%Y-%m') AS year_month
    FROM range(TIMESTAMP '2024-11-01', TIMESTAMP '2025-11-01', INTERVAL 1 MONTH)
)
SELECT id AS employee_id, imie AS first_name, nazwisko AS last_name, first_day::DATE AS month_start
FROM pracownicy, months
