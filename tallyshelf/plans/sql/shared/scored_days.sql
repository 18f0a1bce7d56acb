-- Recent product-days with the z-score of their revenue, and its exact form as in scored_lines.
SELECT *, n * ticks - total AS gap, gap * abs(gap) * (n - 1) AS signed_square,
       n * (n * squares - total * total) AS yardstick, total / 10000 / n AS mean,
       sqrt((n * squares - total * total) / nullif(n * (n - 1), 0)) AS deviation_ticks,
       deviation_ticks / 10000 AS deviation, (ticks - total / n) / nullif(deviation_ticks, 0) AS z_score
FROM (SELECT sale_date, product_id, product_name, sku, sum(line_total) AS revenue,
             (10000 * revenue)::HUGEINT AS ticks, count(*) OVER product AS n,
             sum(ticks) OVER product AS total, sum(ticks * ticks) OVER product AS squares
      FROM recent_lines
      GROUP BY sale_date, product_id, product_name, sku
      WINDOW product AS (PARTITION BY product_id))
