WITH baselines AS (
    SELECT product_id, count(*) AS n, sum(v) AS total, sum(v * v) AS squares,
           stddev_samp(v) AS deviation
    FROM (SELECT product_id, sale_date, (10000 * sum(line_total))::HUGEINT AS v
          FROM dated_items
          WHERE sale_date >= DATE '2025-03-11' AND sale_date < DATE '2025-06-09'
          GROUP BY ALL)
    GROUP BY product_id
    HAVING min(v) < max(v)
), days AS (
    SELECT sale_date, product_id, (10000 * sum(line_total))::HUGEINT AS v FROM feed_lines GROUP BY ALL
)
SELECT sale_date, product_id, v / 10000 AS daily_revenue, gap / n / deviation AS z_score
FROM (SELECT *, n * v - total AS gap FROM days JOIN baselines USING (product_id))
WHERE gap * abs(gap) * (n - 1) > 9 * n * (n * squares - total * total)
