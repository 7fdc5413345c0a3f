SELECT g.productcategory AS ProductCategory, CAST(ROUND(SUM(p.productunitprice * o.quantityordered), 2) AS DOUBLE) AS Total
FROM order_detail o JOIN product p ON p.productid = o.productid
JOIN product_category g ON g.productcategoryid = p.productcategoryid
GROUP BY 1 ORDER BY Total DESC, ProductCategory
