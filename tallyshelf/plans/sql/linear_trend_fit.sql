SELECT product_id, n::INT AS day_count, sum(y)::BIGINT AS total_units,
       if(min(y) = max(y), 0, round(regr_slope(y, x), 6)) AS slope,
       if(min(y) = max(y), min(y), round(regr_intercept(y, x), 6)) AS intercept,
       if(min(y) = max(y), NULL, round(regr_r2(y, x), 6)) AS r_squared
FROM demand
GROUP BY product_id, n
