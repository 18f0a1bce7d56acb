WITH baselines AS (
    SELECT product_id, count(*) AS n, sum(quantity) AS total,
           sum(quantity::HUGEINT * quantity) AS squares, stddev_samp(quantity) AS deviation
    FROM dated_items
    WHERE sale_date >= DATE '2025-03-11' AND sale_date < DATE '2025-06-09'
    GROUP BY product_id
    HAVING min(quantity) < max(quantity)
)
SELECT line_id, order_id, order_date, product_id, quantity, gap / n / deviation AS z_score
FROM (SELECT *, n * quantity - total AS gap FROM feed_lines JOIN baselines USING (product_id))
WHERE gap * abs(gap) * (n - 1) > 9 * n * (n * squares - total * total)
