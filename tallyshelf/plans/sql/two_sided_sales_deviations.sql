WITH days AS (
    SELECT product_id, sale_date, coalesce(10000 * revenue, 0)::HUGEINT AS v
    FROM (SELECT product_id, DATE '2025-04-01' + unnest(range(90))::INT AS sale_date
          FROM product_days
          WHERE product_days.sale_date BETWEEN DATE '2025-04-01' AND DATE '2025-06-29'
          GROUP BY product_id)
    LEFT JOIN product_days USING (product_id, sale_date)
)
SELECT product_id, sale_date, v / 10000 AS daily_revenue, gap / 90 / deviation AS z_score,
       if(gap > 0, 'spike', 'dip') AS direction
FROM (SELECT *, sum(v) OVER product AS total, 90 * v - total AS gap,
             sum(v * v) OVER product AS squares, stddev_samp(v) OVER product AS deviation
      FROM days
      WINDOW product AS (PARTITION BY product_id))
WHERE gap * gap * 89 > 9 * 90 * (90 * squares - total * total)
