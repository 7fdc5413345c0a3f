WITH d AS (SELECT DISTINCT customerid, orderdate FROM order_detail),
l AS (SELECT customerid, orderdate, LAG(orderdate) OVER (PARTITION BY customerid ORDER BY orderdate) AS prev FROM d)
SELECT customerid, orderdate AS OrderDate, prev AS PreviousOrderDate, CAST(orderdate - prev AS BIGINT) AS Days
FROM l WHERE prev IS NOT NULL
