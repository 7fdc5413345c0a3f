WITH l AS (SELECT orderid, orderdate,
  MAX(orderdate) OVER (ORDER BY orderid ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest
  FROM order_detail)
SELECT orderid, orderdate, latest AS LatestEarlierDate, CAST(latest - orderdate AS BIGINT) AS DaysLate
FROM l WHERE orderdate < latest
