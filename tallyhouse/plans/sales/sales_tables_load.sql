-- The accepted employees with their region and their sales.
WITH accepted AS (
    SELECT id, nullif(imie, '') AS imie, nullif(nazwisko, '') AS nazwisko, reg_id
    FROM pracownicy_feed
    WHERE id IS NOT NULL
        AND coalesce(length(imie), 0) <= 50
        AND coalesce(length(nazwisko), 0) <= 50
        AND (reg_id IS NULL OR reg_id IN (SELECT id FROM regiony))
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY line_no) = 1
)
SELECT
    e.id AS employee_id, imie AS first_name, nazwisko AS last_name,
    reg_id AS region_id, nazwa AS region_name,
    count(s.id) AS sale_count,
    coalesce(sum(wartosc), 0)::DECIMAL(28, 2) AS total_amount
FROM accepted e LEFT JOIN regiony r ON r.id = reg_id LEFT JOIN sprzedaz s ON prac_id = e.id
GROUP BY ALL
