-- The employee table after the export is merged in.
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
    n.*,
    CASE
        WHEN o.id IS NULL THEN 'inserted'
        WHEN o.imie IS DISTINCT FROM n.imie
            OR o.nazwisko IS DISTINCT FROM n.nazwisko
            OR o.reg_id IS DISTINCT FROM n.reg_id THEN 'updated'
        ELSE 'unchanged'
    END AS action
FROM accepted n LEFT JOIN pracownicy o ON o.id = n.id
UNION ALL
SELECT *, 'absent' FROM pracownicy ANTI JOIN accepted USING (id)
