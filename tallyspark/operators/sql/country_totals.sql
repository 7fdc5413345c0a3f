SELECT n.country AS Country, CAST(ROUND(SUM(p.productunitprice * o.quantityordered), 0) AS DOUBLE) AS Total
FROM order_detail o JOIN sales_customer c ON c.customerid = o.customerid
JOIN product p ON p.productid = o.productid
JOIN sales_country n ON n.countryid = c.countryid
GROUP BY n.country ORDER BY Total DESC, Country
