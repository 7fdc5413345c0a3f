WITH s AS (
  SELECT r.region, n.country, SUM(p.productunitprice * o.quantityordered) AS amt
  FROM order_detail o JOIN sales_customer c ON c.customerid = o.customerid
  JOIN product p ON p.productid = o.productid
  JOIN sales_country n ON n.countryid = c.countryid
  JOIN sales_region r ON r.regionid = n.regionid
  GROUP BY r.region, n.country),
m AS (SELECT region, MAX(amt) AS best FROM s GROUP BY region)
SELECT s.region AS Region, s.country AS Country, CAST(ROUND(s.amt, 0) AS DOUBLE) AS CountryTotal,
       CAST(1 AS BIGINT) AS CountryRegionalRank
FROM s JOIN m ON m.region = s.region AND m.best = s.amt
ORDER BY Region, Country
