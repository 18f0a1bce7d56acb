SELECT sale_date, status, order_count, exact::DOUBLE AS revenue,
       exact::DOUBLE / nullif(sum(exact) OVER (PARTITION BY sale_date), 0) AS revenue_share
FROM (SELECT sale_date, coalesce(nullif(lower(trim(status, ' ')), ''), 'unknown') AS status,
             count(DISTINCT order_id) AS order_count, sum(line_total) AS exact
      FROM lines
      GROUP BY ALL)
