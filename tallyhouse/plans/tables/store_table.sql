-- Sales per month, without those of February 2024 whose amount is unknown.
SELECT
    coalesce(strftime(dt, '%Y-%m'), 'unknown') AS year_month,
    count(*) AS row_count,
    sum(wartosc)::DECIMAL(28, 2) AS total_amount
FROM sprzedaz
WHERE year_month <> '2024-02' OR wartosc IS NOT NULL
GROUP BY year_month
