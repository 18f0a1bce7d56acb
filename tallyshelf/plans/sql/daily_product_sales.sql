SELECT sale_date, product_id, product_name, sku, units_sold, revenue::DOUBLE AS daily_revenue,
       order_count
FROM product_days
