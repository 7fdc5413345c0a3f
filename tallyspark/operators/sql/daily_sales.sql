SELECT o.orderdate, COUNT(*) AS Lines, CAST(SUM(o.quantityordered) AS BIGINT) AS Units,
       CAST(ROUND(SUM(p.productunitprice * o.quantityordered), 2) AS DOUBLE) AS Total
FROM order_detail o JOIN product p ON p.productid = o.productid GROUP BY 1
