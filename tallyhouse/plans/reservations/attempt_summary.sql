-- Daily counts of logged attempts per pool and outcome.
SELECT
    pool_id,
    coalesce(strftime(attempt_at, '%Y-%m-%d'), 'unknown') AS attempt_day,
    count(*) AS attempts,
    count(*) FILTER (status = 0 AND error_msg IS NULL) AS grants,
    count(*) FILTER (status = 0 AND error_msg IS NOT NULL) AS releases,
    count(*) FILTER (status = 1) AS pool_full,
    count(*) FILTER (status = 2) AS malformed,
    count(*) FILTER (status = 3) AS already_held,
    count(*) FILTER (status = 4) AS not_found,
    count(*) FILTER (status = 9) AS errors,
    count(*) FILTER (status IS NULL OR status NOT IN (0, 1, 2, 3, 4, 9)) AS other_status,
    count(DISTINCT pesel) AS people
FROM res_attempt
GROUP BY pool_id, attempt_day
