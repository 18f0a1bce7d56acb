SELECT id AS product_id, name AS product_name, sku, stock_quantity FROM products
