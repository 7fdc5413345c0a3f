SELECT c.firstname || ' ' || c.lastname AS Name, p.productname AS ProductName, o.orderdate AS OrderDate,
       CAST(p.productunitprice AS DOUBLE) AS ProductUnitPrice, o.quantityordered AS QuantityOrdered,
       CAST(ROUND(p.productunitprice * o.quantityordered, 2) AS DOUBLE) AS Total
FROM order_detail o JOIN sales_customer c ON c.customerid = o.customerid
JOIN product p ON p.productid = o.productid
WHERE c.firstname || ' ' || c.lastname = 'Velmira Oskaru-Dent'
