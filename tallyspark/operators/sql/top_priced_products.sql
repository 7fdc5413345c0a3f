SELECT productid AS ProductID, productname AS ProductName, CAST(productunitprice AS DOUBLE) AS ProductUnitPrice
FROM product ORDER BY productunitprice DESC, productid LIMIT 5
