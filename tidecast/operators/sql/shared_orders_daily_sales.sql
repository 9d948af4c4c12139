-- Daily units per coarse store (nation % 5 + 1) and item (size % 5 + 1) of the shared tables.
SELECT CAST(o.o_orderdate AS DATE) AS date, CAST(c.c_nationkey % 5 + 1 AS INTEGER) AS store,
       CAST(p.p_size % 5 + 1 AS INTEGER) AS item, CAST(COALESCE(SUM(l.l_quantity), 0) AS BIGINT) AS sales
FROM lineitem l
JOIN orders o ON l.l_orderkey = o.o_orderkey
JOIN customer c ON o.o_custkey = c.c_custkey
JOIN part p ON l.l_partkey = p.p_partkey
WHERE c.c_nationkey IS NOT NULL AND p.p_size IS NOT NULL
GROUP BY 1, 2, 3
