SELECT id AS product_id, name AS product_name, sku, stock_quantity,
       (stock_quantity * price::DECIMAL(19, 4))::DOUBLE AS stock_value, last_sale_date,
       (DATE '2025-06-30' - last_sale_date)::INT AS idle_days
FROM products
LEFT JOIN (SELECT product_id AS id, max(sale_date) AS last_sale_date FROM lines GROUP BY ALL) USING (id)
WHERE stock_quantity > 0 AND id NOT IN (SELECT product_id FROM recent_lines)
