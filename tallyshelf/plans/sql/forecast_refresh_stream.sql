WITH seen AS (
    SELECT product_id, sale_date, sum(quantity) AS units
    FROM (SELECT * FROM recent_lines WHERE sale_date < DATE '2025-06-09'
          UNION ALL BY NAME
          SELECT * FROM feed_lines WHERE sale_date >= DATE '2025-06-09')
    GROUP BY ALL
), days AS (
    SELECT min(sale_date) AS first_day, max(sale_date) - min(sale_date) + 1 AS n, unnest(range(n)) AS x
    FROM seen
), sums AS (
    SELECT product_id, n, sum(x) AS sx, sum(units) AS sy, sum(x * x) AS sxx, sum(x * units) AS sxy,
           coalesce(sum(units) FILTER (x >= n - 7), 0) AS recent, unnest(range(1, 8)) AS h
    FROM (SELECT *, first_day + x::INT AS sale_date FROM days)
    JOIN (SELECT product_id, unnest(range((SELECT max(n) FROM days))) AS x FROM seen GROUP BY product_id)
        USING (x)
    LEFT JOIN seen USING (product_id, sale_date)
    GROUP BY product_id, n
)
SELECT product_id, DATE '2025-06-30' + h::INT AS forecast_date,
       round_even(100 * recent / least(n, 7), 0) / 100 AS sma_forecast_units,
       CASE WHEN n = 1 THEN sy
            ELSE greatest(0, round_even(
                100 * (sy * sxx - sx * sxy + (n * sxy - sx * sy) * (n - 1 + h))
                    / (n * sxx - sx * sx), 0)) / 100
       END AS lr_forecast_units,
       greatest(recent / least(n, 7), lr_forecast_units) AS recommended_reorder
FROM sums
