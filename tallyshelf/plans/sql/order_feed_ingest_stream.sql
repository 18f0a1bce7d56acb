SELECT DISTINCT line_id, received_at,
       CASE WHEN order_id IS NULL THEN 'missing_order_id'
            WHEN order_date IS NULL THEN 'missing_order_date'
            WHEN product_id IS NULL THEN 'missing_product_id'
            WHEN quantity IS NULL THEN 'missing_quantity'
            WHEN unit_price IS NULL THEN 'missing_unit_price'
            WHEN id IS NULL THEN 'unknown_product' ELSE 'accepted' END AS outcome,
       if(outcome = 'accepted', order_date::DATE, NULL) AS sale_date,
       if(outcome = 'accepted', quantity * unit_price::DECIMAL(19, 4), NULL)::DOUBLE AS line_total
FROM order_line_feed
LEFT JOIN products ON id = product_id
