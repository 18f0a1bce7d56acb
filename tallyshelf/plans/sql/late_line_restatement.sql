SELECT sale_date,
       round_even((100 * sum(if(received_at < deadline, line_total, 0)))::DOUBLE, 0) / 100
           AS reported_revenue,
       count(DISTINCT order_id) FILTER (received_at < deadline) AS reported_orders,
       round_even((100 * sum(line_total))::DOUBLE, 0) / 100 AS final_revenue,
       count(DISTINCT order_id) AS final_orders,
       count(*) FILTER (received_at >= deadline) AS late_lines,
       reported_revenue <> final_revenue OR reported_orders <> final_orders AS needs_restatement
FROM feed_lines
GROUP BY sale_date
