SELECT report_date, coalesce(line_count, 0) AS line_count, coalesce(total_orders, 0) AS total_orders,
       coalesce(total_revenue, 0) AS total_revenue, coalesce(avg_order_value, 0) AS avg_order_value,
       product_id AS top_product_id
FROM (SELECT unnest(generate_series(DATE '2025-01-01', DATE '2025-07-01', INTERVAL 1 DAY))::DATE
                 AS report_date)
LEFT JOIN day_summaries USING (report_date)
LEFT JOIN (SELECT * FROM day_leaders WHERE rank = 1) USING (report_date)
