SELECT sale_date, product_id, product_name, sku, revenue::DOUBLE AS daily_revenue FROM product_days
