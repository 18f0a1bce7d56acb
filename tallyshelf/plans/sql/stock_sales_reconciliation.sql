WITH pairs AS (
    SELECT product_id, polled_at, lag(polled_at) OVER history AS previous_polled_at,
           stock_quantity - lag(stock_quantity) OVER history AS stock_change
    FROM readings
    WINDOW history AS (PARTITION BY product_id ORDER BY polled_at)
    QUALIFY previous_polled_at IS NOT NULL
)
SELECT p.*, coalesce(sum(quantity), 0)::BIGINT AS units_sold,
       round(stock_change + units_sold, 4) AS unexplained_units
FROM pairs p
LEFT JOIN dated_items i
       ON i.product_id = p.product_id AND order_date > previous_polled_at AND order_date <= polled_at
GROUP BY p.product_id, polled_at, previous_polled_at, stock_change
HAVING unexplained_units <> 0
