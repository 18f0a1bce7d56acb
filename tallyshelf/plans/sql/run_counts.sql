SELECT * FROM (VALUES
    ('products_forecast', (SELECT count(DISTINCT product_id) FROM recent_lines)),
    ('products_fetched', (SELECT count(*) FROM records)),
    ('alerts_raised', (SELECT count(*) FROM alerts))
) counts(metric, value)
