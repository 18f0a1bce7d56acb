-- Sales per product and day, ranked within the day.
SELECT sale_date, product_id, product_name, sku,
       sum(quantity)::BIGINT AS units_sold, sum(line_total) AS revenue,
       count(DISTINCT order_id) AS order_count,
       row_number() OVER (PARTITION BY sale_date ORDER BY sum(line_total) DESC, product_id) AS rank
FROM lines
GROUP BY sale_date, product_id, product_name, sku
