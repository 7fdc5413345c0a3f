WITH s AS (
  SELECT r.region, n.country, SUM(p.productunitprice * o.quantityordered) AS amt
  FROM order_detail o JOIN sales_customer c ON c.customerid = o.customerid
  JOIN product p ON p.productid = o.productid
  JOIN sales_country n ON n.countryid = c.countryid
  JOIN sales_region r ON r.regionid = n.regionid
  GROUP BY r.region, n.country)
SELECT region AS Region, country AS Country, CAST(ROUND(amt, 0) AS DOUBLE) AS CountryTotal,
       CAST(RANK() OVER (PARTITION BY region ORDER BY amt DESC) AS BIGINT) AS TotalRank
FROM s ORDER BY Region, TotalRank, Country
