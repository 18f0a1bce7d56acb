WITH seen AS (
    SELECT as_of::DATE AS run_date, product_id, sale_date, sum(quantity) AS units
    FROM generate_series(TIMESTAMP '2025-06-23 23:30:00', TIMESTAMP '2025-06-29 23:30:00',
                         INTERVAL 1 DAY) runs(as_of)
    JOIN lines ON order_date >= as_of - INTERVAL 90 DAY AND order_date < as_of
    GROUP BY ALL
), days AS (
    SELECT run_date, min(sale_date) AS first_day, max(sale_date) - min(sale_date) + 1 AS n,
           unnest(range(n)) AS x
    FROM seen
    GROUP BY run_date
), sums AS (
    SELECT run_date, product_id, n, sum(x) AS sx, sum(units) AS sy, sum(x * x) AS sxx,
           sum(x * units) AS sxy, coalesce(sum(units) FILTER (x >= n - 7), 0) AS recent,
           unnest(range(1, 8)) AS h
    FROM (SELECT *, first_day + x::INT AS sale_date FROM days)
    JOIN (SELECT DISTINCT run_date, product_id FROM seen) USING (run_date)
    LEFT JOIN seen USING (run_date, product_id, sale_date)
    GROUP BY run_date, product_id, n
)
SELECT run_date, product_id, run_date + h::INT AS forecast_date,
       round_even(100 * recent / least(n, 7), 0) / 100 AS sma_forecast_units,
       CASE WHEN n = 1 THEN sy
            ELSE greatest(0, round_even(
                100 * (sy * sxx - sx * sxy + (n * sxy - sx * sy) * (n - 1 + h))
                    / (n * sxx - sx * sx), 0)) / 100
       END AS lr_forecast_units,
       greatest(recent / least(n, 7), lr_forecast_units) AS recommended_reorder
FROM sums
