SELECT product_id, product_name, sku, sum(quantity)::BIGINT AS units_sold,
       round_even((100 * sum(line_total))::DOUBLE, 0) / 100 AS revenue
FROM lines
GROUP BY product_id, product_name, sku
ORDER BY sum(line_total) DESC, product_id
LIMIT 10
