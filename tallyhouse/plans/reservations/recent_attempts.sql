-- The last 30 entries of the audit log.
SELECT row_number() OVER (ORDER BY attempt_id)::INTEGER AS row_no, *
FROM (SELECT * FROM res_attempt ORDER BY attempt_id DESC LIMIT 30)
