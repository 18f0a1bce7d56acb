SELECT order_id, order_date, status, count(*) AS lines, sum(quantity)::BIGINT AS units_sold,
       sum(line_total)::DOUBLE AS revenue
FROM lines
GROUP BY order_id, order_date, status
