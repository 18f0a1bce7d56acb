-- Complete feed lines of listed products, once each, with the time at which their day is reported.
SELECT DISTINCT f.*, order_date::DATE AS sale_date, sale_date + INTERVAL 47 HOUR AS deadline,
       quantity * unit_price::DECIMAL(19, 4) AS line_total, p.name AS product_name, p.sku
FROM order_line_feed f
JOIN products p ON p.id = f.product_id
WHERE order_id IS NOT NULL AND order_date IS NOT NULL
  AND quantity IS NOT NULL AND unit_price IS NOT NULL
