SELECT lower(trim(customer_name, ' ')) AS customer_key, count(*) AS line_count,
       count(*) FILTER (flagged) AS flagged_lines,
       count(DISTINCT order_id) FILTER (flagged) AS flagged_orders,
       (sum(quantity) FILTER (flagged))::BIGINT AS flagged_units,
       max(order_date) FILTER (flagged) AS last_flagged_at
FROM (SELECT *, signed_square > 9 * yardstick AS flagged FROM scored_lines)
GROUP BY customer_key
HAVING customer_key <> '' AND flagged_lines > 0
