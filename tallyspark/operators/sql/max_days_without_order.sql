WITH days AS (
  SELECT customerid, orderdate, COUNT(*) AS lines FROM order_detail GROUP BY ALL
), spans AS (  -- a day follows the day before it; its further lines follow one another
  SELECT customerid, orderdate, UNNEST(CASE WHEN lines > 1
      THEN [{'since': LAG(orderdate) OVER w, 'times': 1}, {'since': orderdate, 'times': lines - 1}]
      ELSE [{'since': LAG(orderdate) OVER w, 'times': 1}] END, recursive := true)
  FROM days WINDOW w AS (PARTITION BY customerid ORDER BY orderdate)
), longest AS (
  SELECT *, date_diff('day', since, orderdate) AS gap FROM spans WHERE since IS NOT NULL
  QUALIFY RANK() OVER (PARTITION BY customerid ORDER BY gap DESC, orderdate) = 1
)
SELECT customerid AS CustomerID, firstname AS FirstName, lastname AS LastName, country AS Country,
       orderdate AS OrderDate, since AS PreviousOrderDate, CAST(gap AS BIGINT) AS MaxDaysWithoutOrder
FROM (SELECT * EXCLUDE (times), UNNEST(range(times)) FROM longest)
JOIN sales_customer USING (customerid) JOIN sales_country USING (countryid)
ORDER BY MaxDaysWithoutOrder DESC, CustomerID DESC
