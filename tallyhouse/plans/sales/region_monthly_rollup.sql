-- The twelve-month report per region, with subtotals.
WITH months AS (
    SELECT range AS first_day, strftime(range, '%Y-%m') AS year_month
    FROM range(TIMESTAMP '2024-11-01', TIMESTAMP '2025-11-01', INTERVAL 1 MONTH)
),
placed AS (
    SELECT
        r.id AS region_id, nazwa AS region_name,
        e.id AS employee_id, imie AS first_name, nazwisko AS last_name,
        s.id, strftime(dt, '%Y-%m') AS year_month, wartosc
    FROM sprzedaz s JOIN pracownicy e ON e.id = prac_id JOIN regiony r ON r.id = reg_id
),
scopes AS (
    SELECT id AS region_id FROM regiony UNION ALL SELECT NULL
),
periods AS (
    SELECT year_month FROM months UNION ALL SELECT 'ALL'
),
subtotals AS (
    SELECT
        region_id,
        coalesce(year_month, 'ALL') AS period,
        count(*) AS sales,
        count(DISTINCT employee_id) AS sellers,
        count(wartosc) AS amounts,
        sum(wartosc) AS total,
        max(wartosc) AS largest
    FROM placed SEMI JOIN months USING (year_month)
    GROUP BY CUBE (region_id, year_month)
)
SELECT
    scopes.region_id,
    periods.year_month,
    coalesce(sales, 0) AS sale_count,
    coalesce(sellers, 0) AS sellers,
    coalesce(total, 0)::DECIMAL(28, 2) AS total_amount,
    if(sale_count = 0, 0, total::DOUBLE / amounts) AS avg_amount,
    coalesce(largest, 0) AS max_amount
FROM scopes
JOIN periods ON true
LEFT JOIN subtotals s
    ON s.region_id IS NOT DISTINCT FROM scopes.region_id AND s.period = periods.year_month
