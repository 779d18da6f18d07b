-- Each region's best seller in every month, beside the winner of the month before.
WITH placed AS (
    SELECT
        r.id AS region_id, nazwa AS region_name,
        e.id AS employee_id, imie AS first_name, nazwisko AS last_name,
        s.id, strftime(dt, '%Y-%m') AS year_month, wartosc
    FROM sprzedaz s JOIN pracownicy e ON e.id = prac_id JOIN regiony r ON r.id = reg_id
),
winners AS (
    SELECT region_id, year_month, employee_id, sum(wartosc)::DECIMAL(28, 2) AS total_amount
    FROM placed
    WHERE year_month IS NOT NULL
    GROUP BY region_id, year_month, employee_id
    QUALIFY row_number() OVER (
        PARTITION BY region_id, year_month ORDER BY total_amount DESC NULLS FIRST, employee_id
    ) = 1
)
SELECT w.*, previous.employee_id AS previous_employee_id
FROM winners w
LEFT JOIN winners previous ON previous.region_id = w.region_id
    AND previous.year_month = strftime((w.year_month || '-01')::DATE - 1, '%Y-%m')
