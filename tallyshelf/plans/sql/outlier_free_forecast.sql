WITH removed AS (
    SELECT product_id, sale_date, count(*) AS line_count, sum(quantity) AS units
    FROM scored_lines
    WHERE signed_square > 9 * yardstick
    GROUP BY ALL
), sums AS (
    SELECT product_id, n, sum(x) AS sx, sum(kept) AS sy, sum(x * x) AS sxx, sum(x * kept) AS sxy,
           avg(kept) FILTER (x >= n - 7) AS average, coalesce(sum(line_count), 0) AS removed_lines,
           coalesce(sum(units), 0) AS removed_units
    FROM (SELECT *, y - coalesce(units, 0) AS kept
          FROM demand
          LEFT JOIN removed USING (product_id, sale_date))
    GROUP BY product_id, n
)
SELECT product_id, forecast_date, recommended_reorder,
       CASE WHEN n = 1 THEN average
            ELSE greatest(average, 0, round_even(
                100 * (sy * sxx - sx * sxy
                       + (n * sxy - sx * sy) * (n - 1 + (forecast_date - DATE '2025-06-30')))
                    / (n * sxx - sx * sx), 0) / 100)
       END AS cleaned_reorder,
       removed_lines::BIGINT AS removed_lines, removed_units::BIGINT AS removed_units
FROM forecasts
JOIN sums USING (product_id)
