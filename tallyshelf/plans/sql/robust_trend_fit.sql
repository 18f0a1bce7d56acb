WITH RECURSIVE fits AS (
    SELECT product_id, 0 AS refit, regr_slope(y, x) AS plain_slope, regr_slope(y, x) AS slope,
           regr_intercept(y, x) AS intercept
    FROM demand
    WHERE n >= 3
    GROUP BY product_id
    UNION ALL
    SELECT product_id, refit + 1, plain_slope,
           (sum(w) * sum(w * x * y) - sum(w * x) * sum(w * y))
               / (sum(w) * sum(w * x * x) - sum(w * x) ^ 2) AS new_slope,
           (sum(w * y) - new_slope * sum(w * x)) / sum(w)
    FROM (SELECT *, abs(y - intercept - slope * x) AS residual,
                 greatest(2 * avg(residual) OVER (PARTITION BY product_id), 1) AS k,
                 if(residual <= k, 1, k / residual) AS w
          FROM fits
          JOIN demand USING (product_id)
          WHERE refit < 10)
    GROUP BY product_id, refit, plain_slope
)
SELECT product_id, round(plain_slope, 6) AS plain_slope, round(slope, 6) AS slope,
       round(intercept, 6) AS intercept
FROM fits
WHERE refit = 10
