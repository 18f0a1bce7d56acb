SELECT report_date, total_revenue, total_orders, avg_order_value FROM day_summaries
