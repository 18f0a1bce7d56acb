-- Items whose order exists, whatever their product.
SELECT i.*, o.order_date, o.order_date::DATE AS sale_date, o.customer_name, o.status
FROM priced_items i
JOIN store_orders o ON o.id = i.order_id
