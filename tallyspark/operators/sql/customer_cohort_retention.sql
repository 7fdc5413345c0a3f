WITH born AS (SELECT customerid, date_trunc('month', MIN(orderdate)) AS cohort FROM order_detail GROUP BY 1),
sizes AS (SELECT cohort, COUNT(*) AS size FROM born GROUP BY 1),
calendar AS (
  SELECT cohort, size, UNNEST(generate_series(1, date_diff('month', cohort, (SELECT MAX(orderdate) FROM order_detail)))) AS later
  FROM sizes)
SELECT CAST(k.cohort AS DATE) AS CohortMonth, CAST(k.cohort + to_months(CAST(later AS INTEGER)) AS DATE) AS OrderMonth,
       later AS MonthsLater, size AS CohortSize, COUNT(DISTINCT o.customerid) AS Customers, COUNT(DISTINCT o.customerid) / size AS Share
FROM calendar k LEFT JOIN (SELECT * FROM born JOIN order_detail USING (customerid)) o
  ON o.cohort = k.cohort AND date_trunc('month', o.orderdate) = k.cohort + to_months(CAST(later AS INTEGER))
GROUP BY k.cohort, later, size
