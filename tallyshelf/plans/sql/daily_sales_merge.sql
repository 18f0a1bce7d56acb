SELECT sale_date, product_id, count(*) AS line_count, sum(quantity)::BIGINT AS units_sold,
       sum(line_total)::DOUBLE AS daily_revenue
FROM (SELECT * FROM lines WHERE sale_date < DATE '2025-06-09'
      UNION ALL BY NAME
      SELECT * FROM feed_lines WHERE sale_date >= DATE '2025-06-09')
GROUP BY ALL
