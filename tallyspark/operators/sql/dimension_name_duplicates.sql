WITH k AS (
  SELECT 'region' AS Dimension, region AS NaturalKey, regionid AS id FROM sales_region
  UNION ALL SELECT 'country', country, countryid FROM sales_country
  UNION ALL SELECT 'category', productcategory, productcategoryid FROM product_category
  UNION ALL SELECT 'product', productname, productid FROM product)
SELECT Dimension, NaturalKey, COUNT(*) AS Rows, list(id ORDER BY id) AS IDs
FROM k GROUP BY 1, 2 HAVING COUNT(*) >= 2
