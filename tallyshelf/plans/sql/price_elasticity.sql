WITH prices AS (
    SELECT product_id, date_trunc('week', sale_date) AS week_start, unit_price,
           count(*) AS line_count, sum(quantity) AS units
    FROM lines
    WHERE quantity > 0 AND unit_price > 0
    GROUP BY ALL
)
SELECT product_id, count(*)::INT AS week_count, min(price) AS min_price, max(price) AS max_price,
       round(regr_slope(ln(units), ln(price)), 6) AS elasticity
FROM (SELECT product_id, week_start, sum(units) AS units,
             first(unit_price ORDER BY line_count DESC, unit_price)::DOUBLE AS price
      FROM prices
      GROUP BY ALL)
GROUP BY product_id
HAVING count(*) >= 8 AND min(price) < max(price)
