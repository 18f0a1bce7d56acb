SELECT report_date, cents / 100 AS total_revenue, total_orders,
       round_even(cents / total_orders, 0) / 100 AS avg_order_value, top_product_id
FROM (SELECT sale_date AS report_date, round_even((100 * sum(line_total))::DOUBLE, 0) AS cents,
             count(DISTINCT order_id) AS total_orders,
             first(product_id ORDER BY product_revenue DESC, product_id) AS top_product_id
      FROM (SELECT *, sum(line_total) OVER (PARTITION BY sale_date, product_id) AS product_revenue
            FROM feed_lines)
      GROUP BY sale_date)
