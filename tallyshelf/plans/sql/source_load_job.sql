SELECT * FROM (VALUES
    ('products', 'rows', (SELECT count(*) FROM products)),
    ('products', 'repeated_sku', (
        SELECT count(*) FROM products p
        WHERE EXISTS (SELECT 1 FROM products q WHERE q.sku = p.sku AND q.id < p.id))),
    ('products', 'null_stock', (SELECT count(*) FROM products WHERE stock_quantity IS NULL)),
    ('products', 'never_sold', (
        SELECT count(*) FROM products WHERE id NOT IN (SELECT product_id FROM order_items))),
    ('store_orders', 'rows', (SELECT count(*) FROM store_orders)),
    ('store_orders', 'no_lines', (
        SELECT count(*) FROM store_orders WHERE id NOT IN (SELECT order_id FROM order_items))),
    ('store_orders', 'no_customer', (
        SELECT count(*) FROM store_orders WHERE coalesce(trim(customer_name, ' '), '') = '')),
    ('order_items', 'rows', (SELECT count(*) FROM order_items)),
    ('order_items', 'unknown_order', (
        SELECT count(*) FROM order_items WHERE order_id NOT IN (SELECT id FROM store_orders))),
    ('order_items', 'unknown_product', (
        SELECT count(*) FROM order_items WHERE product_id NOT IN (SELECT id FROM products))),
    ('order_items', 'quantity_not_positive', (SELECT count(*) FROM order_items WHERE quantity <= 0)),
    ('order_items', 'repeated_line', (
        SELECT count(*) FROM order_items i
        WHERE EXISTS (SELECT 1 FROM order_items j
                      WHERE j.order_id = i.order_id AND j.product_id = i.product_id
                        AND j.quantity = i.quantity AND j.unit_price = i.unit_price AND j.id < i.id)))
) checks(table_name, check_name, row_count)
