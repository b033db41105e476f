SELECT o_orderkey, l_linenumber, l_partkey,
    1 / count(*) OVER per_order AS row_weight,
    o_totalprice / count(*) OVER per_order AS allocated_price
FROM orders LEFT JOIN lineitem ON l_orderkey = o_orderkey
WINDOW per_order AS (PARTITION BY o_orderkey)
