SELECT product_id, polled_at AS valid_from,
       lead(polled_at) OVER (PARTITION BY product_id ORDER BY polled_at) AS valid_to,
       stock_quantity, previous_stock
FROM (SELECT *, lag(stock_quantity) OVER (PARTITION BY product_id ORDER BY polled_at) AS previous_stock
      FROM readings)
WHERE stock_quantity IS DISTINCT FROM previous_stock
