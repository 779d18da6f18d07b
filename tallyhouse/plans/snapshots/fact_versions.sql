-- One row per unbroken run of packs in which a fact kept its values.
WITH packs AS (
    SELECT id_pack, row_number() OVER (ORDER BY id_pack) AS pack_no
    FROM (SELECT DISTINCT id_pack FROM fact_history)
),
facts AS (
    SELECT * FROM fact_history JOIN packs USING (id_pack)
),
islands AS (
    SELECT
        *,
        pack_no - row_number() OVER (
            PARTITION BY id_fact, col_v1, col_n1, col_d1 ORDER BY pack_no
        ) AS island
    FROM facts
),
runs AS (
    SELECT id_fact, col_v1, col_n1, col_d1, min(id_pack) AS valid_from, max(pack_no) AS last_no
    FROM islands
    GROUP BY id_fact, col_v1, col_n1, col_d1, island
)
SELECT
    id_fact,
    row_number() OVER (PARTITION BY id_fact ORDER BY valid_from)::INTEGER AS version_no,
    valid_from,
    packs.id_pack AS valid_to,
    col_v1, col_n1, col_d1
FROM runs LEFT JOIN packs ON pack_no = last_no + 1
