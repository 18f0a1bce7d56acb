-- A run issues an edition of a date if it sees more of its lines than the run before.
SELECT report_date, (row_number() OVER (PARTITION BY report_date ORDER BY issued_at))::INT AS edition, issued_at,
       issued_at = max(issued_at) OVER (PARTITION BY report_date) AS is_current,
       line_count, total_orders, total_revenue, top_product_id
FROM (SELECT sale_date AS report_date, issued_at, count(*) AS line_count, count(DISTINCT order_id) AS total_orders,
             round_even((100 * sum(line_total))::DOUBLE, 0) / 100 AS total_revenue,
             first(product_id ORDER BY product_revenue DESC, product_id) AS top_product_id
      FROM (SELECT *, sum(line_total) OVER (PARTITION BY issued_at, sale_date, product_id) AS product_revenue
            FROM (SELECT *, TIMESTAMP '2025-06-27 23:00' + to_days(unnest([0, 1, 2, 3])) AS issued_at FROM feed_lines)
            WHERE received_at < issued_at AND sale_date < issued_at::DATE)
      GROUP BY sale_date, issued_at
      QUALIFY line_count > lag(line_count, 1, 0) OVER (PARTITION BY sale_date ORDER BY issued_at))
