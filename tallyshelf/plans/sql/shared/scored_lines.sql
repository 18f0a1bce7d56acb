-- Recent lines with the z-score of their quantity. z > t exactly if signed_square > t² · yardstick.
SELECT *, n * quantity - total AS gap, gap * abs(gap) * (n - 1) AS signed_square,
       n * (n * squares - total * total) AS yardstick, total / n AS mean,
       sqrt((n * squares - total * total) / nullif(n * (n - 1), 0)) AS deviation,
       (quantity - mean) / nullif(deviation, 0) AS z_score
FROM (SELECT *, count(*) OVER product AS n, sum(quantity) OVER product AS total,
             sum(quantity::HUGEINT * quantity) OVER product AS squares
      FROM recent_lines
      WINDOW product AS (PARTITION BY product_id))
