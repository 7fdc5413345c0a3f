SELECT customerid, productid, orderdate, quantityordered, COUNT(*) AS Copies, MIN(orderid) AS FirstOrderID
FROM order_detail GROUP BY 1, 2, 3, 4 HAVING COUNT(*) >= 2
