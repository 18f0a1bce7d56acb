SELECT sale_date, product_id, product_name, sku, daily_revenue, z_score, anomaly_type, detail
FROM findings
WHERE anomaly_category = 'Sales Spikes'
