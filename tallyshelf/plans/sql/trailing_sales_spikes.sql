WITH days AS (
    SELECT product_id, sale_date, revenue, (10000 * revenue)::HUGEINT AS v FROM product_days
)
SELECT d.product_id, d.sale_date, d.revenue::DOUBLE AS daily_revenue, count(*)::INT AS baseline_days,
       (d.v - avg(b.v)) / stddev_samp(b.v) AS z_score
FROM days d
JOIN days b ON b.product_id = d.product_id AND b.sale_date BETWEEN d.sale_date - 90 AND d.sale_date - 1
GROUP BY d.product_id, d.sale_date, d.revenue, d.v
HAVING count(*) >= 10 AND min(b.v) < max(b.v)
   AND (count(*) * d.v - sum(b.v)) * abs(count(*) * d.v - sum(b.v)) * (count(*) - 1)
       > 9 * count(*) * (count(*) * sum(b.v * b.v) - sum(b.v) * sum(b.v))
