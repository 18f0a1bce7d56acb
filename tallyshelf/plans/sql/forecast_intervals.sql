WITH fits AS (
    SELECT product_id, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept
    FROM demand
    WHERE n >= 3
    GROUP BY product_id
), steps AS (
    SELECT product_id, slope, intercept, n,
           sqrt(sum((y - intercept - slope * x) ^ 2) / (n - 2)) AS s, unnest(range(1, 8)) AS h
    FROM fits
    JOIN demand USING (product_id)
    GROUP BY product_id, slope, intercept, n
)
SELECT product_id, DATE '2025-06-30' + h::INT AS forecast_date, round(trend, 6) AS trend_units,
       round(reach, 6) AS margin, round(greatest(trend - reach, 0), 6) AS lower_units,
       round(greatest(trend + reach, 0), 6) AS upper_units
FROM (SELECT *, n - 1 + h AS t, intercept + slope * t AS trend,
             1.96 * s * sqrt(1 + 1 / n + 12 * (t - (n - 1) / 2) ^ 2 / (n * (n ^ 2 - 1))) AS reach
      FROM steps)
