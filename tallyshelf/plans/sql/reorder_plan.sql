-- Demand is counted in parts of 1 / (100 · recent_days) of a unit, which makes it whole.
WITH days AS (
    SELECT product_id, forecast_date, stock_quantity, 100 * recent_days AS unit,
           if(stock_quantity < 0, 0, stock_quantity) * unit AS usable,
           greatest(100 * recent, trend_hundredths::HUGEINT * recent_days) AS parts,
           sum(parts) OVER (PARTITION BY product_id ORDER BY forecast_date) AS so_far
    FROM forecasts
    JOIN products ON id = product_id
)
SELECT product_id, stock_quantity, sum(parts) / unit AS week_demand,
       if(sum(parts) < usable, 0, ceil((sum(parts) - usable) / unit))::BIGINT AS order_units,
       min(forecast_date) FILTER (so_far > usable) AS stockout_date
FROM days
GROUP BY product_id, stock_quantity, unit, usable
