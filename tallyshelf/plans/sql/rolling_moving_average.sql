SELECT product_id, sale_date, y::BIGINT AS units_sold, count(*) OVER recent::INT AS days_used,
       avg(y) OVER recent AS moving_average
FROM demand
WINDOW recent AS (PARTITION BY product_id ORDER BY x ROWS 6 PRECEDING)
