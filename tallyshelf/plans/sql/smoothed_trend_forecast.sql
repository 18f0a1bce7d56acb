WITH RECURSIVE states AS (
    SELECT product_id, x, n, y::DOUBLE AS level, 0::DOUBLE AS trend FROM demand WHERE x = 0
    UNION ALL
    SELECT d.product_id, d.x, d.n, 0.3 * d.y + 0.7 * (s.level + s.trend) AS new_level,
           0.1 * (new_level - s.level) + 0.9 * s.trend
    FROM states s
    JOIN demand d ON d.product_id = s.product_id AND d.x = s.x + 1
)
SELECT product_id, DATE '2025-06-30' + h::INT AS forecast_date,
       greatest(level + h * trend, 0) AS forecast_units
FROM (SELECT *, unnest(range(1, 8)) AS h FROM states WHERE x = n - 1)
