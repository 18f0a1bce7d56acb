-- One stock per product and poll: the last usable record of the last response.
SELECT id AS product_id, polled_at, response_id, stock_quantity
FROM records
WHERE id IS NOT NULL AND stock_quantity IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id, polled_at ORDER BY response_id DESC, position DESC) = 1
