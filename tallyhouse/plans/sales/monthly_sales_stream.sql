-- Sales figures for every employee and month with a sale.
SELECT
    prac_id AS employee_id,
    strftime(dt, '%Y-%m') AS year_month,
    count(*) AS sale_count,
    coalesce(sum(wartosc), 0)::DECIMAL(28, 2) AS total_amount,
    sum(wartosc)::DOUBLE / count(wartosc) AS avg_amount,
    coalesce(max(wartosc), 0) AS max_amount
FROM sprzedaz
WHERE dt IS NOT NULL AND prac_id IN (SELECT id FROM pracownicy)
GROUP BY employee_id, year_month
