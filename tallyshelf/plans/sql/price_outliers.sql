SELECT line_id, product_id, unit_price::DOUBLE AS unit_price, middle / 10000 AS median_price,
       if(ticks > middle, 'high', 'low') AS direction,
       quantity * (ticks - middle) / 10000 AS revenue_effect
FROM (SELECT *, (10000 * unit_price)::DOUBLE AS ticks,
             median(ticks) OVER (PARTITION BY product_id) AS middle
      FROM recent_lines)
WHERE middle > 0 AND (ticks > 2 * middle OR ticks < middle / 2)
