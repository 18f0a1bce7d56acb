SELECT order_id, order_date, product_id, product_name, sku, quantity, z_score, anomaly_type, detail
FROM findings
WHERE anomaly_category = 'High Quantity Orders'
