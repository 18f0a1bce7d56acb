WITH runs AS (
    SELECT unnest(generate_series(TIMESTAMP '2025-06-24 02:00:00', TIMESTAMP '2025-06-30 02:00:00',
                                  INTERVAL 1 DAY)) AS as_of
), seen AS (
    SELECT * FROM runs JOIN lines ON order_date >= as_of - INTERVAL 90 DAY AND order_date < as_of
), observed AS (
    SELECT as_of, product_id, 'line' AS kind, quantity::HUGEINT AS v FROM seen
    UNION ALL
    SELECT as_of, product_id, 'day', (10000 * sum(line_total))::HUGEINT
    FROM seen
    GROUP BY as_of, product_id, sale_date
), judged AS (
    SELECT as_of, kind, count(*) OVER peers AS n, sum(v) OVER peers AS total, n * v - total AS gap,
           gap * abs(gap) * (n - 1) > 9 * n * (n * sum(v * v) OVER peers - total * total) AS flagged
    FROM observed
    WINDOW peers AS (PARTITION BY as_of, product_id, kind)
)
SELECT as_of::DATE AS run_date, count(*) FILTER (kind = 'line') AS lines_scanned,
       count(*) FILTER (kind = 'line' AND flagged) AS high_quantity_orders,
       count(*) FILTER (kind = 'day' AND flagged) AS sales_spikes
FROM runs
LEFT JOIN judged USING (as_of)
GROUP BY as_of
