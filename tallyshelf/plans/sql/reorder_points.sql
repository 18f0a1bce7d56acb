SELECT product_id, avg(y) AS mean_units, coalesce(stddev_samp(y), 0) AS std_units,
       1.645 * std_units * sqrt(7) AS safety_stock,
       greatest(7 * mean_units + safety_stock, 0) AS reorder_point,
       stock_quantity < reorder_point AS below_reorder_point,
       stock_quantity < 10 AS below_flat_threshold
FROM demand
JOIN products ON id = product_id
GROUP BY product_id, stock_quantity
