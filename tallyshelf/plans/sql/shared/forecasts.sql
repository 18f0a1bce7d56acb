-- Average and trend for steps h = 1..7. The trend is the textbook least-squares line, kept as one
-- fraction of whole numbers until it is rounded.
SELECT product_id, product_name, sku, DATE '2025-06-30' + h::INT AS forecast_date,
       recent, least(n, 7) AS recent_days,
       CASE WHEN n = 1 THEN 100 * sy
            ELSE greatest(0, round_even(
                100 * (sy * sxx - sx * sxy + (n * sxy - sx * sy) * (n - 1 + h))
                    / (n * sxx - sx * sx), 0))
       END AS trend_hundredths,
       round_even(100 * recent / recent_days, 0) / 100 AS sma_forecast_units,
       trend_hundredths / 100 AS lr_forecast_units,
       greatest(recent / recent_days, lr_forecast_units) AS recommended_reorder
FROM (SELECT product_id, product_name, sku, n, sum(x) AS sx, sum(y) AS sy, sum(x * x) AS sxx,
             sum(x * y) AS sxy, sum(y) FILTER (x >= n - 7) AS recent, unnest(range(1, 8)) AS h
      FROM demand
      GROUP BY product_id, product_name, sku, n)
