SELECT product_id, avg(y) AS moving_average FROM demand WHERE x >= n - 7 GROUP BY product_id
