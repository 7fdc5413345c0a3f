SELECT * FROM order_detail ORDER BY orderid LIMIT 5
