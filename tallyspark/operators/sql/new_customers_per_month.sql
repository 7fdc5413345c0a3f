WITH f AS (SELECT customerid, MIN(orderdate) AS d FROM order_detail GROUP BY 1),
m AS (SELECT CAST(year(d) AS BIGINT) AS Year, CAST(month(d) AS BIGINT) AS Month, COUNT(*) AS NewCustomers FROM f GROUP BY 1, 2)
SELECT Year, Month, NewCustomers,
       CAST(SUM(NewCustomers) OVER (ORDER BY Year, Month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS CustomersToDate
FROM m
