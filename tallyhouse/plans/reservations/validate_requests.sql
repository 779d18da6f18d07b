-- Every request, flagged if its identifier is not eleven digits.
SELECT DISTINCT
    request_seq,
    pool_id,
    op,
    nullif(pesel, '') AS pesel,
    coalesce(NOT regexp_full_match(pesel, '([0-9]{11})?'), false) AS is_malformed
FROM res_request
