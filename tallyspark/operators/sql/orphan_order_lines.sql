SELECT o.orderid, c.customerid IS NULL AS MissingCustomer, p.productid IS NULL AS MissingProduct
FROM order_detail o LEFT JOIN sales_customer c ON c.customerid = o.customerid
LEFT JOIN product p ON p.productid = o.productid
WHERE c.customerid IS NULL OR p.productid IS NULL
