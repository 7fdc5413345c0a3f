SELECT orderid, customerid, quantityordered FROM order_detail WHERE quantityordered <= 0
