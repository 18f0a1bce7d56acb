-- Each product's reading of its latest poll.
SELECT * FROM readings QUALIFY polled_at = max(polled_at) OVER (PARTITION BY product_id)
