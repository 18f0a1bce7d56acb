SELECT line_id, finding, CASE WHEN finding = 'differs' THEN fields END AS differing_fields,
       feed_quantity, database_quantity
FROM (SELECT line_id, f.quantity AS feed_quantity, d.quantity AS database_quantity,
             CASE WHEN f.line_id IS NULL THEN 'missing_in_feed'
                  WHEN d.line_id IS NULL THEN 'missing_in_database' ELSE 'differs' END AS finding,
             concat_ws(',',
                 if(f.order_id IS DISTINCT FROM d.order_id, 'order_id', NULL),
                 if(f.order_date IS DISTINCT FROM d.order_date, 'order_date', NULL),
                 if(f.product_id IS DISTINCT FROM d.product_id, 'product_id', NULL),
                 if(f.quantity IS DISTINCT FROM d.quantity, 'quantity', NULL),
                 if(f.unit_price::DECIMAL(19, 4) IS DISTINCT FROM d.unit_price, 'unit_price', NULL)
             ) AS fields
      FROM (SELECT DISTINCT * FROM order_line_feed) f
      FULL JOIN (SELECT * FROM dated_items WHERE sale_date >= DATE '2025-06-09') d USING (line_id))
WHERE finding <> 'differs' OR fields <> ''
