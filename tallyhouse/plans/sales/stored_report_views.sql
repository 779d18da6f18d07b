-- Both reports, from the employees and sales as the two feeds leave them.
WITH accepted AS (
    SELECT id, nullif(imie, '') AS imie, nullif(nazwisko, '') AS nazwisko, reg_id
    FROM pracownicy_feed
    WHERE id IS NOT NULL
        AND coalesce(length(imie), 0) <= 50
        AND coalesce(length(nazwisko), 0) <= 50
        AND (reg_id IS NULL OR reg_id IN (SELECT id FROM regiony))
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY line_no) = 1
),
staff (employee_id, first_name, last_name, reg_id) AS (
    FROM accepted UNION ALL FROM pracownicy ANTI JOIN accepted USING (id)
),
winners AS (
    SELECT *
    FROM sprzedaz_feed
    WHERE id IS NOT NULL AND (
        op = 'delete'
        OR op = 'upsert' AND (prac_id IS NULL OR prac_id IN (SELECT employee_id FROM staff))
    )
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY change_seq DESC) = 1
),
sales (id, year_month, employee_id, amount) AS (
    SELECT id, strftime(dt, '%Y-%m'), prac_id, wartosc FROM winners WHERE op = 'upsert'
    UNION ALL
    SELECT id, strftime(dt, '%Y-%m'), prac_id, wartosc FROM sprzedaz ANTI JOIN winners USING (id)
),
grid AS (
    SELECT staff.*, strftime(range, '%Y-%m') AS year_month
    FROM staff, range(TIMESTAMP '2024-11-01', TIMESTAMP '2025-11-01', INTERVAL 1 MONTH)
),
totals AS (
    SELECT staff.*, year_month, nazwa, sum(amount) AS total
    FROM sales JOIN staff USING (employee_id) JOIN regiony r ON r.id = reg_id
    WHERE year_month = '2024-02'
    GROUP BY ALL
)
SELECT
    'monthly' AS view_name, employee_id, year_month, first_name, last_name,
    NULL AS region_id, NULL AS region_name,
    count(id) AS sale_count,
    coalesce(sum(amount), 0)::DECIMAL(28, 2) AS total_amount,
    if(sale_count = 0, 0, sum(amount)::DOUBLE / count(amount)) AS avg_amount,
    coalesce(max(amount), 0) AS max_amount
FROM grid LEFT JOIN sales USING (employee_id, year_month)
GROUP BY employee_id, year_month, first_name, last_name
UNION ALL
SELECT
    'top_seller', employee_id, year_month, first_name, last_name, reg_id, nazwa,
    NULL, total::DECIMAL(28, 2), NULL, NULL
FROM totals
QUALIFY row_number() OVER (PARTITION BY reg_id ORDER BY total DESC NULLS FIRST, employee_id) = 1
