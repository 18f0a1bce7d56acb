SELECT DISTINCT product_id, product_name, sku FROM recent_lines
