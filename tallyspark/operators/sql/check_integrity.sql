WITH pk AS (
  SELECT 'sales_region' AS TableName, (SELECT COUNT(*) FROM sales_region WHERE regionid IS NULL OR regionid IN (SELECT regionid FROM sales_region GROUP BY 1 HAVING COUNT(*) > 1)) AS v
  UNION ALL SELECT 'sales_country', (SELECT COUNT(*) FROM sales_country WHERE countryid IS NULL OR countryid IN (SELECT countryid FROM sales_country GROUP BY 1 HAVING COUNT(*) > 1))
  UNION ALL SELECT 'sales_customer', (SELECT COUNT(*) FROM sales_customer WHERE customerid IS NULL OR customerid IN (SELECT customerid FROM sales_customer GROUP BY 1 HAVING COUNT(*) > 1))
  UNION ALL SELECT 'product_category', (SELECT COUNT(*) FROM product_category WHERE productcategoryid IS NULL OR productcategoryid IN (SELECT productcategoryid FROM product_category GROUP BY 1 HAVING COUNT(*) > 1))
  UNION ALL SELECT 'product', (SELECT COUNT(*) FROM product WHERE productid IS NULL OR productid IN (SELECT productid FROM product GROUP BY 1 HAVING COUNT(*) > 1))
  UNION ALL SELECT 'order_detail', (SELECT COUNT(*) FROM order_detail WHERE orderid IS NULL OR orderid IN (SELECT orderid FROM order_detail GROUP BY 1 HAVING COUNT(*) > 1))),
nn AS (
  SELECT 'sales_region' AS TableName, (SELECT COUNT(*) FROM sales_region WHERE regionid IS NULL OR region IS NULL) AS v
  UNION ALL SELECT 'sales_country', (SELECT COUNT(*) FROM sales_country WHERE countryid IS NULL OR country IS NULL OR regionid IS NULL)
  UNION ALL SELECT 'sales_customer', (SELECT COUNT(*) FROM sales_customer WHERE customerid IS NULL OR firstname IS NULL OR lastname IS NULL OR address IS NULL OR city IS NULL OR countryid IS NULL)
  UNION ALL SELECT 'product_category', (SELECT COUNT(*) FROM product_category WHERE productcategoryid IS NULL OR productcategory IS NULL OR productcategorydescription IS NULL)
  UNION ALL SELECT 'product', (SELECT COUNT(*) FROM product WHERE productid IS NULL OR productname IS NULL OR productunitprice IS NULL OR productcategoryid IS NULL)
  UNION ALL SELECT 'order_detail', (SELECT COUNT(*) FROM order_detail WHERE orderid IS NULL OR customerid IS NULL OR productid IS NULL OR orderdate IS NULL OR quantityordered IS NULL)),
fk AS (
  SELECT 'sales_country' AS TableName, 'fk_regionid' AS Rule, (SELECT COUNT(*) FROM sales_country x WHERE NOT EXISTS (SELECT 1 FROM sales_region y WHERE y.regionid = x.regionid)) AS v
  UNION ALL SELECT 'sales_customer', 'fk_countryid', (SELECT COUNT(*) FROM sales_customer x WHERE NOT EXISTS (SELECT 1 FROM sales_country y WHERE y.countryid = x.countryid))
  UNION ALL SELECT 'product', 'fk_productcategoryid', (SELECT COUNT(*) FROM product x WHERE NOT EXISTS (SELECT 1 FROM product_category y WHERE y.productcategoryid = x.productcategoryid))
  UNION ALL SELECT 'order_detail', 'fk_customerid', (SELECT COUNT(*) FROM order_detail x WHERE NOT EXISTS (SELECT 1 FROM sales_customer y WHERE y.customerid = x.customerid))
  UNION ALL SELECT 'order_detail', 'fk_productid', (SELECT COUNT(*) FROM order_detail x WHERE NOT EXISTS (SELECT 1 FROM product y WHERE y.productid = x.productid)))
SELECT TableName, 'primary_key' AS Rule, CAST(v AS BIGINT) AS Violations FROM pk
UNION ALL SELECT TableName, 'not_null', CAST(v AS BIGINT) FROM nn
UNION ALL SELECT TableName, Rule, CAST(v AS BIGINT) FROM fk
