-- People linked, directly or through others, by showing the same token.
WITH RECURSIVE shown AS (
    SELECT DISTINCT pesel, idr
    FROM res_attempt
    WHERE regexp_full_match(pesel, '[0-9]{11}')
        AND regexp_full_match(idr, '[0-9A-F]{32}')
        AND idr <> repeat('0', 32)
),
links AS (
    SELECT DISTINCT a.pesel, b.pesel AS other
    FROM shown a JOIN shown b ON a.idr = b.idr AND a.pesel <> b.pesel
),
reachable AS (
    SELECT pesel, other FROM links
    UNION
    SELECT r.pesel, l.other FROM reachable r JOIN links l ON l.pesel = r.other
)
SELECT pesel, min(other) AS group_pesel, count(*) AS group_size
FROM reachable
GROUP BY pesel
