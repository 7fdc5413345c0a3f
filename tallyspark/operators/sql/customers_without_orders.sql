SELECT customerid, firstname || ' ' || lastname AS Name FROM sales_customer
WHERE customerid NOT IN (SELECT customerid FROM order_detail)
