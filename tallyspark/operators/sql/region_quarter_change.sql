WITH s AS (
  SELECT r.region, CAST(year(o.orderdate) AS BIGINT) AS Year, CAST(quarter(o.orderdate) AS BIGINT) AS Quarter,
         SUM(p.productunitprice * o.quantityordered) AS amt
  FROM order_detail o JOIN sales_customer c ON c.customerid = o.customerid
  JOIN product p ON p.productid = o.productid
  JOIN sales_country n ON n.countryid = c.countryid
  JOIN sales_region r ON r.regionid = n.regionid
  GROUP BY 1, 2, 3)
SELECT a.region AS Region, a.Year, a.Quarter, CAST(ROUND(a.amt, 2) AS DOUBLE) AS Total,
       CAST(ROUND(b.amt, 2) AS DOUBLE) AS PreviousTotal, CAST(ROUND(a.amt - b.amt, 2) AS DOUBLE) AS Change
FROM s a LEFT JOIN s b ON b.region = a.region
  AND b.Year * 4 + b.Quarter = a.Year * 4 + a.Quarter - 1
