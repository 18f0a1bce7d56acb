-- Order lines: items whose order and product both exist.
SELECT i.*, p.name AS product_name, p.sku
FROM dated_items i
JOIN products p ON p.id = i.product_id
