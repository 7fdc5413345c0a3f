SELECT p.productid AS ProductID, p.productname AS ProductName, MIN(o.orderdate) AS FirstSale,
       MAX(o.orderdate) AS LastSale, COUNT(o.orderid) AS Lines
FROM product p LEFT JOIN order_detail o ON o.productid = p.productid GROUP BY 1, 2
