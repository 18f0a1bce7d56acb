-- The reorder advice with a column per date.
SELECT *
FROM (SELECT product_id, product_name, sku, forecast_date::VARCHAR AS day, recommended_reorder
      FROM forecasts)
PIVOT (avg(recommended_reorder) FOR day IN (
    '2025-07-01', '2025-07-02', '2025-07-03', '2025-07-04', '2025-07-05', '2025-07-06', '2025-07-07'))
