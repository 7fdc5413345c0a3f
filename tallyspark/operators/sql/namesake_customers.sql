SELECT firstname || ' ' || lastname AS Name, COUNT(*) AS Customers, MIN(customerid) AS MinCustomerID, MAX(customerid) AS MaxCustomerID
FROM sales_customer GROUP BY 1 HAVING COUNT(*) >= 2
