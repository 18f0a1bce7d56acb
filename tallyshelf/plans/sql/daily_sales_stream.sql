SELECT sale_date, product_id, product_name, sku, sum(quantity)::BIGINT AS units_sold,
       sum(line_total)::DOUBLE AS revenue
FROM feed_lines
WHERE received_at < deadline
  AND deadline <= (SELECT max(order_date) FROM feed_lines WHERE received_at < deadline)
GROUP BY ALL
