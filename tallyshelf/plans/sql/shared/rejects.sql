-- Responses and records that could not be checked.
SELECT response_id, 0 AS position, polled_at, NULL::BIGINT AS id, failure AS reason
FROM responses
WHERE failure IS NOT NULL
UNION ALL
SELECT response_id, position, polled_at, id,
       if(stock_text IS NULL, 'missing_stock', 'invalid_stock')
FROM records
WHERE stock_quantity IS NULL
