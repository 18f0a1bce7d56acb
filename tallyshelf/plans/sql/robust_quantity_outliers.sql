SELECT line_id, order_id, product_id, quantity, median_quantity,
       median(abs(quantity - median_quantity)) OVER (PARTITION BY product_id) AS median_deviation,
       0.6745 * (quantity - median_quantity) / greatest(median_deviation, 1) AS score
FROM (SELECT *, median(quantity::DOUBLE) OVER (PARTITION BY product_id) AS median_quantity
      FROM recent_lines)
QUALIFY score > 3.5
