-- Each region's top customer for February 2000.
WITH totals AS (
    SELECT
        r_regionkey AS region_id, r_name AS region_name,
        c_custkey AS customer_id, c_name AS customer_name,
        sum(try_cast(o_totalprice::VARCHAR AS DECIMAL(18, 2)))::DECIMAL(28, 2) AS total_amount
    FROM orders
    JOIN customer ON c_custkey = o_custkey
    JOIN nation ON n_nationkey = c_nationkey
    JOIN region ON r_regionkey = n_regionkey
    WHERE strftime(o_orderdate, '%Y-%m') = '2000-02'
    GROUP BY ALL
)
SELECT * FROM totals
QUALIFY row_number() OVER (
    PARTITION BY region_id ORDER BY total_amount DESC NULLS FIRST, customer_id
) = 1
