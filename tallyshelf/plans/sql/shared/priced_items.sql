-- Order items with their price taken to four decimals and their exact revenue.
SELECT id AS line_id, order_id, product_id, quantity,
       unit_price::DECIMAL(19, 4) AS unit_price,
       quantity * unit_price::DECIMAL(19, 4) AS line_total
FROM order_items
