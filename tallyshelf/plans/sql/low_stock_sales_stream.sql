SELECT DISTINCT line_id, response_id, position, product_id, polled_at, stock_quantity, order_date,
       quantity
FROM records
JOIN order_line_feed ON product_id = id
WHERE stock_quantity < 10 AND quantity > 0
  AND order_date >= polled_at AND order_date < polled_at + INTERVAL 30 MINUTE
