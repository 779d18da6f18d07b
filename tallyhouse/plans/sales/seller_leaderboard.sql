-- All sellers of February 2024, ranked within their region.
WITH placed AS (
    SELECT
        r.id AS region_id, nazwa AS region_name,
        e.id AS employee_id, imie AS first_name, nazwisko AS last_name,
        s.id, strftime(dt, '%Y-%m') AS year_month, wartosc
    FROM sprzedaz s JOIN pracownicy e ON e.id = prac_id JOIN regiony r ON r.id = reg_id
),
totals AS (
    SELECT
        region_id, region_name, employee_id, first_name, last_name,
        sum(wartosc)::DECIMAL(28, 2) AS total_amount
    FROM placed
    WHERE year_month = '2024-02'
    GROUP BY ALL
)
SELECT
    region_id,
    employee_id,
    total_amount,
    rank() OVER (PARTITION BY region_id ORDER BY total_amount DESC NULLS LAST) AS region_rank,
    (max(total_amount) OVER peers - total_amount)::DECIMAL(28, 2) AS gap_to_best,
    total_amount::DOUBLE / nullif(sum(total_amount) OVER peers, 0)::DOUBLE AS region_share
FROM totals
WINDOW peers AS (PARTITION BY region_id)
