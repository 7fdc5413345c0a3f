SELECT n.country AS Country, COUNT(*) AS Customers,
       COUNT(*) FILTER (WHERE c.customerid IN (SELECT customerid FROM order_detail)) AS Buyers
FROM sales_customer c JOIN sales_country n ON n.countryid = c.countryid GROUP BY 1
