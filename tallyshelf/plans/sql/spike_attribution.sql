SELECT product_id, sale_date, revenue::DOUBLE AS daily_revenue, count(*) AS order_count,
       first(order_id ORDER BY order_revenue DESC, order_id) AS top_order_id,
       max(order_revenue)::DOUBLE AS top_order_revenue, sum(outsized)::BIGINT AS outsized_lines
FROM scored_days
JOIN (SELECT product_id, sale_date, order_id, sum(line_total) AS order_revenue,
             count(*) FILTER (signed_square > 9 * yardstick) AS outsized
      FROM scored_lines
      GROUP BY ALL) USING (product_id, sale_date)
WHERE signed_square > 9 * yardstick
GROUP BY product_id, sale_date, revenue
