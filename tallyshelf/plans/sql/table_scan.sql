WITH counted AS (
    SELECT 'products' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM products
    UNION ALL BY NAME
    SELECT 'store_orders' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM store_orders
    UNION ALL BY NAME
    SELECT 'order_items' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM order_items
)
SELECT table_name, column_name,
       CASE data_type WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string'
                      WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(data_type) END AS data_type,
       row_count, row_count - filled AS null_count
FROM (UNPIVOT counted ON COLUMNS(* EXCLUDE (table_name, row_count)) INTO NAME column_name VALUE filled)
JOIN information_schema.columns USING (table_name, column_name)
