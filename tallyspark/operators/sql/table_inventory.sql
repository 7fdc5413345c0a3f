SELECT * FROM (
  SELECT 'order_detail' AS TableName, COUNT(*) AS RowCount FROM order_detail
  UNION ALL SELECT 'product', COUNT(*) FROM product
  UNION ALL SELECT 'product_category', COUNT(*) FROM product_category
  UNION ALL SELECT 'sales_country', COUNT(*) FROM sales_country
  UNION ALL SELECT 'sales_customer', COUNT(*) FROM sales_customer
  UNION ALL SELECT 'sales_region', COUNT(*) FROM sales_region) ORDER BY TableName
