SELECT sale_date, product_id, product_name, sku, x::INT AS day_index, y::BIGINT AS units_sold
FROM demand
