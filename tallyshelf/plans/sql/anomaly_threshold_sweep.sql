WITH scored AS (
    SELECT 'High Quantity Orders' AS category, product_id, signed_square, yardstick FROM scored_lines
    UNION ALL
    SELECT 'Sales Spikes', product_id, signed_square, yardstick FROM scored_days
)
SELECT anomaly_category, halves / 2 AS z_threshold, count(product_id) AS anomaly_count,
       count(DISTINCT product_id) AS product_count
FROM (SELECT *, unnest([4, 5, 6, 7, 8, 10]) AS halves
      FROM (VALUES ('High Quantity Orders'), ('Sales Spikes')) c(anomaly_category))
LEFT JOIN scored ON category = anomaly_category AND 4 * signed_square > halves * halves * yardstick
GROUP BY anomaly_category, halves
