SELECT product_id, product_name, sku, stock_quantity, anomaly_type, detail, detected_at
FROM findings
WHERE anomaly_category = 'Negative Stock'
