SELECT * FROM (VALUES
    ('sales_report_job', 'summary', 1),
    ('sales_report_job', 'top_products', (
        SELECT count(*) FROM day_leaders WHERE report_date = DATE '2025-06-29')),
    ('sales_report_job', 'raw_lines', (SELECT count(*) FROM lines WHERE sale_date = DATE '2025-06-29')),
    ('forecast_job', 'detail', (SELECT count(*) FROM forecasts)),
    ('forecast_job', 'pivot', (SELECT count(DISTINCT product_id) FROM forecasts)),
    ('low_stock_job', 'alerts', (SELECT count(*) FROM alerts)),
    ('low_stock_job', 'rejects', (SELECT count(*) FROM rejects)),
    ('low_stock_job', 'digest', (
        SELECT coalesce(sum(pages), 0)::BIGINT
        FROM (SELECT ceil(count(*) / 40) AS pages FROM alerts GROUP BY detected_at))),
    ('anomaly_job', 'high_quantity_orders', (SELECT count(quantity) FROM findings)),
    ('anomaly_job', 'negative_stock', (SELECT count(stock_quantity) FROM findings)),
    ('anomaly_job', 'sales_spikes', (SELECT count(daily_revenue) FROM findings)),
    ('anomaly_job', 'combined_csv', (SELECT count(*) FROM findings))
) counts(job, dataset, row_count)
