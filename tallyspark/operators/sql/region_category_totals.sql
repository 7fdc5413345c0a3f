SELECT r.region AS Region, g.productcategory AS ProductCategory, COUNT(*) AS Lines,
       CAST(ROUND(SUM(p.productunitprice * o.quantityordered), 2) AS DOUBLE) AS Total
FROM order_detail o JOIN sales_customer c ON c.customerid = o.customerid
JOIN product p ON p.productid = o.productid
JOIN product_category g ON g.productcategoryid = p.productcategoryid
JOIN sales_country n ON n.countryid = c.countryid
JOIN sales_region r ON r.regionid = n.regionid
GROUP BY 1, 2
