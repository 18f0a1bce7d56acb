SELECT order_id, lag(order_id) OVER alike AS previous_order_id, order_date, line_count, lines_total
FROM (SELECT order_id, order_date, lower(trim(customer_name, ' ')) AS customer,
             list_sort(list((product_id, quantity, unit_price))) AS basket,
             count(*) AS line_count, sum(line_total)::DOUBLE AS lines_total
      FROM dated_items
      WHERE trim(customer_name, ' ') <> ''
      GROUP BY ALL)
WINDOW alike AS (PARTITION BY customer, basket ORDER BY order_date, order_id)
QUALIFY order_date <= lag(order_date) OVER alike + INTERVAL 10 MINUTE
