WITH outcomes(test_name, failing_rows) AS (
    SELECT 'line_key_unique', count(*)
    FROM (SELECT 1 FROM lineitem GROUP BY l_orderkey, l_linenumber HAVING count(l_orderkey + l_linenumber) > 1)
    UNION ALL SELECT 'line_order_exists', count(l_orderkey) FROM lineitem ANTI JOIN orders ON l_orderkey = o_orderkey
    UNION ALL SELECT 'line_quantity_non_negative', count(*) FROM lineitem WHERE l_quantity < 0
    UNION ALL SELECT 'order_customer_not_null', count(*) FROM orders WHERE o_custkey IS NULL
    UNION ALL SELECT 'order_customer_exists', count(o_custkey) FROM orders ANTI JOIN customer ON o_custkey = c_custkey
    UNION ALL SELECT 'order_status_accepted', count(*) FROM orders WHERE o_orderstatus NOT IN ('F', 'O')
    UNION ALL SELECT 'order_not_future', count(*) FROM orders WHERE o_orderdate >= TIMESTAMP '2001-01-02'
    UNION ALL SELECT 'balance_non_negative', count(*) FROM customer WHERE c_acctbal < 0
)
SELECT *, failing_rows = 0 AS passed FROM outcomes
