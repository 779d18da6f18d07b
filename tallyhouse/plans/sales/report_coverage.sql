-- All sales by month and by whether the reports can place them.
SELECT
    coalesce(strftime(dt, '%Y-%m'), 'unknown') AS year_month,
    CASE
        WHEN dt IS NULL THEN 'no_date'
        WHEN e.id IS NULL THEN 'no_employee'
        WHEN r.id IS NULL THEN 'no_region'
        ELSE 'covered'
    END AS coverage,
    count(*) AS sale_count,
    count(*) FILTER (wartosc IS NULL) AS null_amounts,
    coalesce(sum(wartosc), 0)::DECIMAL(28, 2) AS total_amount
FROM sprzedaz LEFT JOIN pracownicy e ON e.id = prac_id LEFT JOIN regiony r ON r.id = reg_id
GROUP BY year_month, coverage
