SELECT product_id, product_name, sku, sum(quantity)::BIGINT AS units_sold,
       sum(line_total)::DOUBLE AS revenue
FROM lines
GROUP BY ALL
