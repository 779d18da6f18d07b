-- The integrity rules that the incoming tables break.
WITH checks (table_name, rule, column_name, key_value, row_count) AS (
    SELECT 'fact_feed', 'not_null', 'id_fact', '*', count(*)
    FROM fact_feed WHERE id_fact IS NULL
    UNION ALL
    SELECT 'pracownicy_feed', 'not_null', 'id', '*', count(*)
    FROM pracownicy_feed WHERE id IS NULL
    UNION ALL
    SELECT 'sprzedaz_feed', 'not_null', 'id', '*', count(*)
    FROM sprzedaz_feed WHERE id IS NULL
    UNION ALL
    SELECT 'fact_feed', 'unique', 'id_fact', id_fact::VARCHAR, count(*)
    FROM fact_feed GROUP BY id_fact HAVING count(id_fact) > 1
    UNION ALL
    SELECT 'pracownicy_feed', 'unique', 'id', id::VARCHAR, count(*)
    FROM pracownicy_feed GROUP BY id HAVING count(id) > 1
    UNION ALL
    SELECT 'res_request', 'unique', 'request_seq', request_seq::VARCHAR, count(*)
    FROM res_request GROUP BY request_seq HAVING count(request_seq) > 1
    UNION ALL
    SELECT 'fact_feed', 'max_length', 'col_v1', '*', count(*)
    FROM fact_feed WHERE length(col_v1) > 100
    UNION ALL
    SELECT 'pracownicy_feed', 'max_length', 'imie', '*', count(*)
    FROM pracownicy_feed WHERE length(imie) > 50
    UNION ALL
    SELECT 'pracownicy_feed', 'max_length', 'nazwisko', '*', count(*)
    FROM pracownicy_feed WHERE length(nazwisko) > 50
    UNION ALL
    SELECT 'res_request', 'max_length', 'pesel', '*', count(*)
    FROM res_request WHERE length(pesel) > 11
    UNION ALL
    SELECT 'res_request', 'max_length', 'idr', '*', count(*)
    FROM res_request WHERE length(idr) > 32
    UNION ALL
    SELECT 'pracownicy_feed', 'foreign_key', 'reg_id', reg_id::VARCHAR, count(reg_id)
    FROM pracownicy_feed WHERE reg_id NOT IN (SELECT id FROM regiony) GROUP BY reg_id
    UNION ALL
    SELECT 'sprzedaz_feed', 'foreign_key', 'prac_id', prac_id::VARCHAR, count(prac_id)
    FROM sprzedaz_feed WHERE prac_id NOT IN (SELECT id FROM pracownicy) GROUP BY prac_id
    UNION ALL
    SELECT 'res_request', 'foreign_key', 'pool_id', pool_id::VARCHAR, count(pool_id)
    FROM res_request WHERE pool_id NOT IN (SELECT pool_id FROM res_config) GROUP BY pool_id
)
SELECT * FROM checks WHERE row_count > 0
