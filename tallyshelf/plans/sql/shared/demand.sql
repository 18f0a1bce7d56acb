-- Each recently sold product's zero-filled daily units y.
SELECT product_id, product_name, sku, sale_date, x, n, coalesce(units, 0) AS y
FROM (SELECT product_id, product_name, sku, unnest(range((SELECT max(n) FROM calendar))) AS x
      FROM recent_lines
      GROUP BY product_id, product_name, sku)
JOIN calendar USING (x)
LEFT JOIN (SELECT product_id, sale_date, sum(quantity) AS units FROM recent_lines GROUP BY ALL)
    USING (product_id, sale_date)
