WITH s AS (
  SELECT n.country, c.customerid, SUM(p.productunitprice * o.quantityordered) AS amt
  FROM order_detail o JOIN sales_customer c ON c.customerid = o.customerid
  JOIN product p ON p.productid = o.productid
  JOIN sales_country n ON n.countryid = c.countryid GROUP BY 1, 2),
r AS (SELECT *, RANK() OVER (PARTITION BY country ORDER BY amt DESC) AS rk FROM s)
SELECT country AS Country, customerid AS CustomerID, CAST(ROUND(amt, 2) AS DOUBLE) AS Total, CAST(rk AS BIGINT) AS CustomerRank
FROM r WHERE rk <= 10
