WITH errors AS (
    SELECT *, abs(sum(y) OVER (PARTITION BY product_id, w ORDER BY x
                               ROWS BETWEEN w PRECEDING AND 1 PRECEDING) - w * y) AS scaled_error
    FROM (SELECT *, unnest([3, 7, 14, 28]) AS w FROM demand WHERE n > 28)
)
SELECT product_id, w AS window_days,
       sum(scaled_error) FILTER (x >= 28) / (w * (n - 28)) AS mean_abs_error,
       row_number() OVER (PARTITION BY product_id ORDER BY mean_abs_error, w) = 1 AS is_best,
       avg(y) FILTER (x >= n - w) AS next_forecast
FROM errors
GROUP BY product_id, w, n
