SELECT order_id, order_date, customer_name, product_id, product_name, sku, quantity,
       unit_price::DOUBLE AS unit_price, line_total::DOUBLE AS line_total
FROM lines
WHERE sale_date = DATE '2025-06-29'
