WITH key_groups AS (
    SELECT 127 - grouping(
        l_orderkey, l_partkey, l_suppkey, l_linenumber, l_returnflag, l_linestatus, l_shipdate
    ) AS bits
    FROM lineitem
    GROUP BY CUBE (
        l_orderkey, l_partkey, l_suppkey, l_linenumber, l_returnflag, l_linestatus, l_shipdate
    )
),
qualifying AS (
    SELECT s.bits, count(g.bits) AS distinct_groups,
        coalesce((SELECT count(*) FROM lineitem) / nullif(count(g.bits), 0), 0) AS fanout_ratio
    FROM range(1, 128) s(bits) LEFT JOIN key_groups g ON g.bits = s.bits
    GROUP BY s.bits
    HAVING fanout_ratio <= 1.001
)
SELECT
    array_to_string([
        name FOR name, i IN [
            'l_orderkey', 'l_partkey', 'l_suppkey', 'l_linenumber',
            'l_returnflag', 'l_linestatus', 'l_shipdate'
        ] IF bits & (128 >> i) != 0
    ], '/') AS key_columns,
    bit_count(bits)::INT AS column_count, distinct_groups, fanout_ratio
FROM qualifying q
WHERE NOT EXISTS (SELECT 1 FROM qualifying p WHERE p.bits != q.bits AND p.bits & q.bits = p.bits)
