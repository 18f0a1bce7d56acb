SELECT product_id, measure, count(*) AS observations, avg(v) AS mean_value, stddev_samp(v) AS std_value
FROM (SELECT product_id, 'quantity' AS measure, quantity AS v FROM recent_lines
      UNION ALL
      SELECT product_id, 'daily_revenue', sum(line_total) FROM recent_lines GROUP BY product_id, sale_date)
GROUP BY ALL
HAVING min(v) < max(v)
