WITH m AS (
  SELECT monthname(o.orderdate) AS Month, SUM(ROUND(p.productunitprice * o.quantityordered, 0)) AS t
  FROM order_detail o JOIN product p ON p.productid = o.productid GROUP BY 1)
SELECT Month, CAST(t AS DOUBLE) AS Total, CAST(RANK() OVER (ORDER BY t DESC) AS BIGINT) AS TotalRank FROM m
