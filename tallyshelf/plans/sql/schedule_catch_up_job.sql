WITH days AS (
    SELECT unnest([TIMESTAMP '2025-06-29', TIMESTAMP '2025-06-30']) AS midnight
), scanned AS (
    SELECT * FROM days JOIN lines ON order_date >= midnight + INTERVAL 2 HOUR - INTERVAL 30 DAY
                                 AND order_date < midnight + INTERVAL 2 HOUR
), observed AS (
    SELECT midnight, product_id, 'line' AS kind, quantity::HUGEINT AS v FROM scanned
    UNION ALL
    SELECT midnight, product_id, 'day', (10000 * sum(line_total))::HUGEINT
    FROM scanned
    GROUP BY midnight, product_id, sale_date
), flagged AS (
    SELECT midnight, kind, count(*) OVER peers AS n, sum(v) OVER peers AS total, n * v - total AS gap
    FROM observed
    WINDOW peers AS (PARTITION BY midnight, product_id, kind)
    QUALIFY 4 * gap * abs(gap) * (n - 1) > 25 * n * (n * sum(v * v) OVER peers - total * total)
), nights AS (
    SELECT midnight,
           (SELECT count(*) FROM flagged f WHERE f.midnight = d.midnight AND kind = 'line') AS outsized,
           (SELECT count(*) FROM flagged f WHERE f.midnight = d.midnight AND kind = 'day') AS spikes,
           (SELECT count(*) FROM products WHERE stock_quantity < 0) AS negative,
           (SELECT count(*) FROM lines WHERE sale_date = midnight::DATE - 1) AS reported_lines,
           (SELECT count(DISTINCT product_id) FROM lines WHERE sale_date = midnight::DATE - 1) AS reported_products,
           (SELECT count(DISTINCT product_id) FROM lines
            WHERE order_date >= midnight + INTERVAL 1410 MINUTE - INTERVAL 90 DAY
              AND order_date < midnight + INTERVAL 1410 MINUTE) AS sold_products
    FROM days d
), polls AS (
    SELECT polled_at,
           (SELECT count(*) FROM records r WHERE r.polled_at = p.polled_at AND stock_quantity < 15) AS low,
           (SELECT count(*) FROM rejects r WHERE r.polled_at = p.polled_at) AS rejected
    FROM (SELECT DISTINCT polled_at FROM inventory_polls) p
    WHERE polled_at >= TIMESTAMP '2025-06-29' AND polled_at < TIMESTAMP '2025-07-01'
)
SELECT 'anomaly_job' AS job, midnight + INTERVAL 2 HOUR AS as_of,
       unnest(['high_quantity_orders', 'negative_stock', 'sales_spikes', 'combined_csv']) AS dataset,
       unnest([outsized, negative, spikes, outsized + negative + spikes]) AS row_count
FROM nights
UNION ALL
SELECT 'sales_report_job', midnight + INTERVAL 23 HOUR, unnest(['summary', 'top_products', 'raw_lines', 'email']),
       unnest([1, least(reported_products, 10), reported_lines, 1])
FROM nights
UNION ALL
SELECT 'forecast_job', midnight + INTERVAL 1410 MINUTE, unnest(['detail', 'pivot']),
       unnest([7 * sold_products, sold_products])
FROM nights
UNION ALL
SELECT 'low_stock_job', polled_at, unnest(['alerts', 'rejects', 'digest']), unnest([low, rejected, (low + 39) // 40])
FROM polls
