SELECT p.productid AS ProductID, p.productname AS ProductName, CAST(SUM(o.quantityordered) AS BIGINT) AS Units,
       COUNT(*) AS Lines, CAST(ROUND(SUM(p.productunitprice * o.quantityordered), 2) AS DOUBLE) AS Total
FROM order_detail o JOIN product p ON p.productid = o.productid GROUP BY 1, 2
