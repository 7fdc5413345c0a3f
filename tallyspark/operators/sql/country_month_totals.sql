SELECT n.country AS Country, CAST(year(o.orderdate) AS BIGINT) AS Year, CAST(month(o.orderdate) AS BIGINT) AS Month,
       COUNT(*) AS Lines, CAST(ROUND(SUM(p.productunitprice * o.quantityordered), 2) AS DOUBLE) AS Total
FROM order_detail o JOIN sales_customer c ON c.customerid = o.customerid
JOIN product p ON p.productid = o.productid
JOIN sales_country n ON n.countryid = c.countryid
GROUP BY 1, 2, 3
