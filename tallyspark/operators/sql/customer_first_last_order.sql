SELECT customerid, MIN(orderdate) AS FirstOrderDate, MAX(orderdate) AS LastOrderDate,
       COUNT(*) AS Lines, COUNT(DISTINCT orderdate) AS OrderDays
FROM order_detail GROUP BY customerid
