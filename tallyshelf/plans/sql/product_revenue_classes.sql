SELECT product_id, units_sold, exact::DOUBLE AS revenue, rank,
       running::DOUBLE / overall AS cumulative_share,
       CASE WHEN running - exact < 0.80 * overall THEN 'A'
            WHEN running - exact < 0.95 * overall THEN 'B' ELSE 'C' END AS revenue_class
FROM (SELECT product_id, sum(quantity)::BIGINT AS units_sold, sum(line_total) AS exact,
             row_number() OVER best_first AS rank, sum(exact) OVER best_first AS running,
             sum(exact) OVER () AS overall
      FROM recent_lines
      GROUP BY product_id
      HAVING exact > 0
      WINDOW best_first AS (ORDER BY exact DESC, product_id))
