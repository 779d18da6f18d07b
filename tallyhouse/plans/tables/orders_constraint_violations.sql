-- The integrity rules that the order schema breaks.
WITH checks (table_name, rule, column_name, key_value, row_count) AS (
    SELECT 'lineitem', 'not_null', 'l_linenumber', '*', count(*)
    FROM lineitem WHERE l_linenumber IS NULL
    UNION ALL
    SELECT 'orders', 'not_null', 'o_custkey', '*', count(*)
    FROM orders WHERE o_custkey IS NULL
    UNION ALL
    SELECT
        'lineitem', 'unique', 'l_orderkey,l_linenumber', l_orderkey || ',' || l_linenumber, count(*)
    FROM lineitem GROUP BY l_orderkey, l_linenumber HAVING count(l_orderkey + l_linenumber) > 1
    UNION ALL
    SELECT 'lineitem', 'foreign_key', 'l_orderkey', l_orderkey::VARCHAR, count(l_orderkey)
    FROM lineitem WHERE l_orderkey NOT IN (SELECT o_orderkey FROM orders) GROUP BY l_orderkey
    UNION ALL
    SELECT 'orders', 'foreign_key', 'o_custkey', o_custkey::VARCHAR, count(o_custkey)
    FROM orders WHERE o_custkey NOT IN (SELECT c_custkey FROM customer) GROUP BY o_custkey
)
SELECT * FROM checks WHERE row_count > 0
