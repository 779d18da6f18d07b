-- Best sellers of February 2024 that differ after the pending sales and staff changes.
WITH winners AS (
    SELECT *
    FROM sprzedaz_feed
    WHERE id IS NOT NULL AND (
        op = 'delete'
        OR op = 'upsert' AND (prac_id IS NULL OR prac_id IN (SELECT id FROM pracownicy))
    )
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY change_seq DESC) = 1
),
merged AS (
    SELECT id, dt, prac_id, wartosc, change_seq AS last_change_seq FROM winners WHERE op = 'upsert'
    UNION ALL
    SELECT *, NULL FROM sprzedaz ANTI JOIN winners USING (id)
),
accepted AS (
    SELECT id, nullif(imie, '') AS imie, nullif(nazwisko, '') AS nazwisko, reg_id
    FROM pracownicy_feed
    WHERE id IS NOT NULL
        AND coalesce(length(imie), 0) <= 50
        AND coalesce(length(nazwisko), 0) <= 50
        AND (reg_id IS NULL OR reg_id IN (SELECT id FROM regiony))
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY line_no) = 1
),
staff AS (
    SELECT * FROM accepted UNION ALL SELECT * FROM pracownicy ANTI JOIN accepted USING (id)
),
old_best AS (
    SELECT r.id AS region_id, e.id AS employee_id, sum(wartosc)::DECIMAL(28, 2) AS total_amount
    FROM sprzedaz JOIN pracownicy e ON e.id = prac_id JOIN regiony r ON r.id = reg_id
    WHERE strftime(dt, '%Y-%m') = '2024-02'
    GROUP BY r.id, e.id
    QUALIFY row_number() OVER (
        PARTITION BY region_id ORDER BY total_amount DESC NULLS FIRST, employee_id
    ) = 1
),
new_best AS (
    SELECT r.id AS region_id, e.id AS employee_id, sum(wartosc)::DECIMAL(28, 2) AS total_amount
    FROM merged JOIN staff e ON e.id = prac_id JOIN regiony r ON r.id = reg_id
    WHERE strftime(dt, '%Y-%m') = '2024-02'
    GROUP BY r.id, e.id
    QUALIFY row_number() OVER (
        PARTITION BY region_id ORDER BY total_amount DESC NULLS FIRST, employee_id
    ) = 1
)
SELECT
    region_id,
    o.employee_id AS old_employee_id, n.employee_id AS new_employee_id,
    o.total_amount AS old_total_amount, n.total_amount AS new_total_amount
FROM old_best o FULL JOIN new_best n USING (region_id)
WHERE o.employee_id IS DISTINCT FROM n.employee_id OR o.total_amount IS DISTINCT FROM n.total_amount
