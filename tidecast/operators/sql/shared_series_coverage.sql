-- Readiness of the fine series (nation, brand number) of the shared tables.
WITH d AS (
  SELECT CAST(c.c_nationkey AS INTEGER) AS store,
         TRY_CAST(regexp_extract(p.p_brand, '#(\d+)', 1) AS INTEGER) AS item,
         CAST(o.o_orderdate AS DATE) AS date
  FROM lineitem l
  JOIN orders o ON l.l_orderkey = o.o_orderkey
  JOIN customer c ON o.o_custkey = c.c_custkey
  JOIN part p ON l.l_partkey = p.p_partkey),
s AS (SELECT DISTINCT store, item, date FROM d WHERE store IS NOT NULL AND item IS NOT NULL)
SELECT store, item, COUNT(*) AS daily_rows, MIN(date) AS start_date, MAX(date) AS end_date,
       CAST(MAX(date) - MIN(date) + 1 AS INTEGER) AS days_of_data,
       MAX(date) - MIN(date) + 1 >= 90 AS sufficient, COUNT(*) >= 90 AS eligible
FROM s GROUP BY 1, 2
