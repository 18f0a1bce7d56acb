WITH series AS (
    SELECT product_id, origin, x, coalesce(units_sold, 0) AS y
    FROM (SELECT *, origin - 90 + x::INT AS sale_date
          FROM (SELECT DISTINCT product_id, origin, unnest(range(97)) AS x
                FROM (VALUES (DATE '2025-06-02'), (DATE '2025-06-09'), (DATE '2025-06-16'),
                             (DATE '2025-06-23')) origins(origin)
                JOIN product_days ON sale_date BETWEEN origin - 90 AND origin - 1))
    LEFT JOIN product_days USING (product_id, sale_date)
), sums AS (
    SELECT product_id, origin, sum(x) AS sx, sum(y) AS sy, sum(x * x) AS sxx, sum(x * y) AS sxy,
           avg(y) FILTER (x >= 83) AS average
    FROM series
    WHERE x < 90
    GROUP BY ALL
), predictions AS (
    SELECT product_id, y, average,
           greatest(0, round_even(
               100 * (sy * sxx - sx * sxy + (90 * sxy - sx * sy) * x) / (90 * sxx - sx * sx), 0)) / 100
               AS trend,
           greatest(average, trend) AS reorder
    FROM series
    JOIN sums USING (product_id, origin)
    WHERE x >= 90
)
SELECT product_id, model, count(*)::INT AS points, round(avg(abs(units - y)), 6) AS mean_abs_error,
       round(avg(units - y), 6) AS bias
FROM (UNPIVOT predictions ON average, trend, reorder INTO NAME model VALUE units)
GROUP BY ALL
