WITH q AS (
  SELECT 'Q' || CAST(quarter(o.orderdate) AS VARCHAR) AS Quarter, CAST(year(o.orderdate) AS BIGINT) AS Year,
         o.customerid AS CustomerID, ROUND(SUM(p.productunitprice * o.quantityordered), 0) AS t
  FROM order_detail o JOIN product p ON p.productid = o.productid GROUP BY 1, 2, 3),
r AS (SELECT *, RANK() OVER (PARTITION BY Year, Quarter ORDER BY t DESC) AS rk FROM q)
SELECT Quarter, Year, CustomerID, CAST(t AS DOUBLE) AS Total, CAST(rk AS BIGINT) AS CustomerRank
FROM r WHERE rk <= 5 ORDER BY Year, Quarter, CustomerRank, CustomerID
