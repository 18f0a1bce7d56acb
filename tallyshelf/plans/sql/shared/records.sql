-- The product records of the good responses.
SELECT response_id, position::INT AS position, polled_at,
       CASE WHEN json_type(r, '$.id') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(r ->> 'id' AS BIGINT) END AS id,
       if(json_exists(r, '$.name'), r ->> 'name', 'Unknown') AS name,
       if(json_exists(r, '$.sku'), r ->> 'sku', 'N/A') AS sku,
       if(json_exists(r, '$.stockQuantity'), r ->> 'stockQuantity', r ->> 'stock_quantity')
           AS stock_text,
       CASE WHEN isfinite(TRY_CAST(stock_text AS DOUBLE))
            THEN TRY_CAST(stock_text AS DOUBLE) END AS stock_quantity
FROM (SELECT response_id, polled_at, unnest(elements) AS r,
             generate_subscripts(elements, 1) AS position
      FROM responses
      WHERE failure IS NULL)
