-- The report's figures per day. Halves are exact as doubles, so cents round correctly.
SELECT sale_date AS report_date, count(*) AS line_count, count(DISTINCT order_id) AS total_orders,
       round_even((100 * sum(line_total))::DOUBLE, 0) AS cents, cents / 100 AS total_revenue,
       round_even(cents / total_orders, 0) / 100 AS avg_order_value
FROM lines
GROUP BY sale_date
