SELECT line_id, order_id, order_date, customer_name, product_id, product_name, sku, quantity,
       unit_price::DOUBLE AS unit_price, line_total::DOUBLE AS line_total, lower(trim(status, ' ')) AS status
FROM lines
WHERE lower(trim(status, ' ')) IN ('cancelled', 'refunded')
