SELECT *, CASE WHEN line_count = 0 THEN 'no_lines' WHEN difference > 0 THEN 'over' ELSE 'under' END
              AS finding
FROM (SELECT o.id AS order_id, o.order_date, o.total_amount::DECIMAL(19, 4)::DOUBLE AS total_amount,
             count(i.line_id) AS line_count, coalesce(sum(line_total), 0)::DOUBLE AS lines_total,
             (o.total_amount::DECIMAL(19, 4) - coalesce(sum(line_total), 0))::DOUBLE AS difference
      FROM store_orders o
      LEFT JOIN priced_items i ON i.order_id = o.id
      GROUP BY o.id, o.order_date, o.total_amount)
WHERE line_count = 0 OR abs(difference) > 0.01
