WITH s AS (
  SELECT p.productid, p.productname, p.productcategoryid, SUM(p.productunitprice * o.quantityordered) AS amt
  FROM order_detail o JOIN product p ON p.productid = o.productid GROUP BY 1, 2, 3),
r AS (SELECT *, RANK() OVER (PARTITION BY productcategoryid ORDER BY amt DESC) AS rk FROM s)
SELECT g.productcategory AS ProductCategory, r.productid AS ProductID, r.productname AS ProductName,
       CAST(ROUND(r.amt, 2) AS DOUBLE) AS Total, CAST(r.rk AS BIGINT) AS ProductRank
FROM r JOIN product_category g ON g.productcategoryid = r.productcategoryid WHERE r.rk <= 3
