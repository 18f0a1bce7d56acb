WITH RECURSIVE passes AS (
    SELECT line_id, product_id, quantity, 0 AS number, NULL::DOUBLE AS z_score, false AS flagged
    FROM recent_lines
    UNION ALL
    SELECT line_id, product_id, quantity, number + 1, gap / n / deviation,
           gap * abs(gap) * (n - 1) > 9 * n * (n * squares - total * total)
    FROM (SELECT *, count(*) OVER product AS n, sum(quantity) OVER product AS total,
                 sum(quantity::HUGEINT * quantity) OVER product AS squares,
                 stddev_samp(quantity) OVER product AS deviation, n * quantity - total AS gap
          FROM passes
          WHERE NOT flagged AND number < 10
          WINDOW product AS (PARTITION BY product_id))
)
SELECT line_id, product_id, quantity, number AS found_in_round, z_score FROM passes WHERE flagged
