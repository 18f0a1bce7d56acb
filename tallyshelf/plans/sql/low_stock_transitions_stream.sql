WITH accepted AS (
    SELECT *
    FROM records
    WHERE id IS NOT NULL AND stock_quantity IS NOT NULL
    QUALIFY (polled_at <= max(polled_at) OVER (
        PARTITION BY id ORDER BY response_id, position
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) IS NOT TRUE
)
SELECT id AS product_id, polled_at, if(stock_quantity < 10, 'went_low', 'recovered') AS transition,
       stock_quantity, response_id
FROM accepted
QUALIFY (stock_quantity < 10) <> lag(stock_quantity < 10, 1, false) OVER (PARTITION BY id ORDER BY polled_at)
