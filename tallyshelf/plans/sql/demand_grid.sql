SELECT sale_date, product_id, product_name, sku FROM demand
