WITH runs AS (
    SELECT unnest(generate_series(TIMESTAMP '2025-06-24 02:00:00', TIMESTAMP '2025-06-30 02:00:00',
                                  INTERVAL 1 DAY)) AS as_of
), seen AS (
    SELECT * FROM runs JOIN lines ON order_date >= as_of - INTERVAL 90 DAY AND order_date < as_of
), observed AS (
    SELECT as_of, 'High Quantity Orders' AS anomaly_category, product_id, sale_date, line_id, quantity::HUGEINT AS v
    FROM seen
    UNION ALL
    SELECT as_of, 'Sales Spikes', product_id, sale_date, 0, (10000 * sum(line_total))::HUGEINT
    FROM seen
    GROUP BY as_of, product_id, sale_date
), judged AS (
    SELECT *, as_of::DATE AS run_date, count(*) OVER peers AS n, sum(v) OVER peers AS total, n * v - total AS gap,
           n * sum(v * v) OVER peers - total * total AS spread,
           gap * abs(gap) * (n - 1) > 9 * n * spread AS flagged
    FROM observed
    WINDOW peers AS (PARTITION BY as_of, product_id, anomaly_category)
)
SELECT anomaly_category, product_id, sale_date, line_id,
       min(run_date) FILTER (flagged) AS first_run_date, max(run_date) FILTER (flagged) AS last_run_date,
       (count(*) FILTER (flagged))::INT AS runs_flagged,
       arg_max(gap / sqrt(n * spread / (n - 1)), run_date) FILTER (flagged) AS last_z_score,
       CASE DATE '2025-06-30' WHEN first_run_date THEN 'new' WHEN last_run_date THEN 'open'
                              WHEN max(run_date) THEN 'cleared' ELSE 'aged_out' END AS state
FROM judged
GROUP BY anomaly_category, product_id, sale_date, line_id
HAVING runs_flagged > 0
