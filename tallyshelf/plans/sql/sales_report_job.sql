SELECT l.*, total_revenue, total_orders, avg_order_value,
       TIMESTAMP '2025-06-30 23:30:00' AS generated_at
FROM day_leaders l
JOIN day_summaries USING (report_date)
WHERE report_date = DATE '2025-06-29'
