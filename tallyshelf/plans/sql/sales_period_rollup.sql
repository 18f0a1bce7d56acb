SELECT grain, period_start, cents / 100 AS total_revenue, total_orders, products_sold, units_sold,
       round_even(cents / total_orders, 0) / 100 AS avg_order_value
FROM (SELECT grain, date_trunc(grain, sale_date)::DATE AS period_start,
             round_even((100 * sum(line_total))::DOUBLE, 0) AS cents,
             count(DISTINCT order_id) AS total_orders, count(DISTINCT product_id) AS products_sold,
             sum(quantity)::BIGINT AS units_sold
      FROM (SELECT *, unnest(['week', 'month', 'quarter']) AS grain FROM lines)
      GROUP BY ALL)
