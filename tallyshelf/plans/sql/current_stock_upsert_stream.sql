SELECT product_id, stock_quantity, polled_at, response_id, stock_quantity < 10 AS is_low
FROM latest_readings
