SELECT c.firstname || ' ' || c.lastname AS Name,
       CAST(ROUND(SUM(p.productunitprice * o.quantityordered), 2) AS DOUBLE) AS Total
FROM order_detail o JOIN sales_customer c ON c.customerid = o.customerid
JOIN product p ON p.productid = o.productid
GROUP BY 1 ORDER BY Total DESC, Name
