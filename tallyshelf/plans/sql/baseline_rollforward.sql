SELECT baseline_date, product_id, count(*) AS line_count, avg(quantity) AS mean_quantity,
       stddev_samp(quantity) AS std_quantity
FROM (SELECT DATE '2025-06-26' + unnest(range(4))::INT AS baseline_date)
JOIN lines ON sale_date BETWEEN baseline_date - 89 AND baseline_date
GROUP BY ALL
