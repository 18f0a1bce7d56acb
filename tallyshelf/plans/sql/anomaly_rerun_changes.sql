-- Lowering the threshold from 3 to 2.5 adds the findings in between, and withdraws none.
SELECT DATE '2025-06-30' AS run_date, anomaly_category, product_id, order_id, quantity, sale_date,
       NULL::INTEGER AS stock_quantity, count(*) AS change
FROM (SELECT 'High Quantity Orders' AS anomaly_category, product_id, order_id, quantity, signed_square, yardstick
      FROM scored_lines
      UNION ALL BY NAME
      SELECT 'Sales Spikes' AS anomaly_category, product_id, sale_date, signed_square, yardstick
      FROM scored_days)
WHERE 4 * signed_square > 25 * yardstick AND signed_square <= 9 * yardstick
GROUP BY anomaly_category, product_id, order_id, quantity, sale_date
