-- The lines of the 90-day lookback, which has no upper bound.
SELECT * FROM lines WHERE order_date >= TIMESTAMP '2025-06-30 23:30:00' - INTERVAL 90 DAY
