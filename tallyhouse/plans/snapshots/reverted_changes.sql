-- Cells that changed in one pack and changed back in the next.
WITH packs AS (
    SELECT id_pack, row_number() OVER (ORDER BY id_pack) AS pack_no
    FROM (SELECT DISTINCT id_pack FROM fact_history)
),
facts AS (
    SELECT * FROM fact_history JOIN packs USING (id_pack)
),
triples AS (
    SELECT b.id_fact, b.id_pack, a, b, c
    FROM facts a
    JOIN facts b ON b.id_fact = a.id_fact AND b.pack_no = a.pack_no + 1
    JOIN facts c ON c.id_fact = a.id_fact AND c.pack_no = a.pack_no + 2
)
SELECT id_fact, id_pack, 'COL_V1' AS col_name, a.col_v1 AS usual_value, b.col_v1 AS odd_value
FROM triples
WHERE a.col_v1 IS NOT DISTINCT FROM c.col_v1 AND a.col_v1 IS DISTINCT FROM b.col_v1
UNION ALL
SELECT
    id_fact, id_pack, 'COL_N1',
    regexp_replace(rtrim(rtrim(a.col_n1::VARCHAR, '0'), '.'), '^(-?)0[.]', '\1.'),
    regexp_replace(rtrim(rtrim(b.col_n1::VARCHAR, '0'), '.'), '^(-?)0[.]', '\1.')
FROM triples
WHERE a.col_n1 IS NOT DISTINCT FROM c.col_n1 AND a.col_n1 IS DISTINCT FROM b.col_n1
UNION ALL
SELECT
    id_fact, id_pack, 'COL_D1',
    strftime(a.col_d1, '%Y-%m-%d %H:%M:%S'),
    strftime(b.col_d1, '%Y-%m-%d %H:%M:%S')
FROM triples
WHERE a.col_d1 IS NOT DISTINCT FROM c.col_d1 AND a.col_d1 IS DISTINCT FROM b.col_d1
