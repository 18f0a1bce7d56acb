-- The three detectors' findings, stacked.
SELECT order_id, order_date, product_id, product_name, sku, quantity, z_score,
       'High Quantity Order' AS anomaly_type,
       printf('qty=%d (μ=%.1f, σ=%.1f, z=%.2f)', quantity, mean, deviation, z_score) AS detail,
       'High Quantity Orders' AS anomaly_category
FROM scored_lines
WHERE signed_square > 9 * yardstick
UNION ALL BY NAME
SELECT id AS product_id, name AS product_name, sku, 'Negative Stock' AS anomaly_type,
       'stock=' || stock_quantity || ' (must be ≥ 0)' AS detail,
       'Negative Stock' AS anomaly_category, stock_quantity,
       TIMESTAMP '2025-06-30 23:30:00' AS detected_at
FROM products
WHERE stock_quantity < 0
UNION ALL BY NAME
SELECT product_id, product_name, sku, z_score, 'Sales Spike' AS anomaly_type,
       printf('revenue=$%.2f (μ=$%.2f, σ=$%.2f, z=%.2f)', revenue::DOUBLE, mean, deviation, z_score)
           AS detail,
       'Sales Spikes' AS anomaly_category, sale_date, revenue::DOUBLE AS daily_revenue
FROM scored_days
WHERE signed_square > 9 * yardstick
