WITH s AS (
  SELECT CAST(year(o.orderdate) AS BIGINT) AS Year, CAST(month(o.orderdate) AS BIGINT) AS Month,
         SUM(p.productunitprice * o.quantityordered) AS amt
  FROM order_detail o JOIN product p ON p.productid = o.productid GROUP BY 1, 2)
SELECT Year, Month, CAST(ROUND(amt, 2) AS DOUBLE) AS Total,
       CAST(RANK() OVER (PARTITION BY Year ORDER BY amt DESC) AS BIGINT) AS MonthRank FROM s
