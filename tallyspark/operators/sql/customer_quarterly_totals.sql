SELECT 'Q' || CAST(quarter(o.orderdate) AS VARCHAR) AS Quarter, CAST(year(o.orderdate) AS BIGINT) AS Year,
       o.customerid AS CustomerID, CAST(ROUND(SUM(p.productunitprice * o.quantityordered), 0) AS DOUBLE) AS Total
FROM order_detail o JOIN product p ON p.productid = o.productid
GROUP BY 1, 2, 3 ORDER BY Year, Quarter, CustomerID
