SELECT sale_date, product_id, product_name, sku, units_sold FROM product_days
