-- The audit log without the rows of the first configured pool.
SELECT * FROM res_attempt WHERE pool_id IS DISTINCT FROM (SELECT min(pool_id) FROM res_config)
