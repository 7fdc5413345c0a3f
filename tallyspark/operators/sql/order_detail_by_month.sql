SELECT CAST(DATE_TRUNC('month', orderdate) AS DATE) AS OrderMonth, COUNT(*) AS Lines,
       COUNT(DISTINCT customerid) AS Customers, COUNT(DISTINCT productid) AS Products
FROM order_detail GROUP BY 1
