WITH totals AS (
  SELECT customerid, MAX(orderdate) AS recent, COUNT(DISTINCT orderdate) AS days, SUM(productunitprice * quantityordered) AS spend
  FROM order_detail JOIN product USING (productid) GROUP BY 1)
SELECT customerid AS CustomerID, recent AS LastOrderDate, days AS OrderDays, CAST(ROUND(spend, 2) AS DOUBLE) AS Spend,
       1 + (RANK() OVER (ORDER BY recent NULLS FIRST) - 1) * 5 // COUNT(*) OVER () AS Recency,
       1 + (RANK() OVER (ORDER BY days NULLS FIRST) - 1) * 5 // COUNT(*) OVER () AS Frequency,
       1 + (RANK() OVER (ORDER BY spend NULLS FIRST) - 1) * 5 // COUNT(*) OVER () AS Monetary
FROM totals
