SELECT DISTINCT firstname || ' ' || lastname AS Name FROM sales_customer ORDER BY Name
