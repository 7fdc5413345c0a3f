WITH d AS (SELECT DISTINCT customerid, orderdate FROM order_detail),
g AS (SELECT customerid, orderdate - LAG(orderdate) OVER (PARTITION BY customerid ORDER BY orderdate) AS days FROM d)
SELECT customerid, COUNT(*) + 1 AS OrderDays, AVG(days) AS MeanDays,
       CAST(quantile_cont(days, 0.5) AS DOUBLE) AS MedianDays, CAST(MAX(days) AS BIGINT) AS MaxDays
FROM g WHERE days IS NOT NULL GROUP BY customerid
