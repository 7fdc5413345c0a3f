WITH d AS (
  SELECT o.customerid, o.orderdate, SUM(p.productunitprice * o.quantityordered) AS amt
  FROM order_detail o JOIN product p ON p.productid = o.productid GROUP BY 1, 2)
SELECT customerid, orderdate, CAST(ROUND(amt, 2) AS DOUBLE) AS DaySpend,
       CAST(ROUND(SUM(amt) OVER (PARTITION BY customerid ORDER BY orderdate), 2) AS DOUBLE) AS RunningSpend
FROM d
