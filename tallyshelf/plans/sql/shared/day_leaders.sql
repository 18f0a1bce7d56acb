-- The ten best products of each day.
SELECT sale_date AS report_date, rank::INT AS rank, product_id, product_name, sku, units_sold,
       round_even((100 * revenue)::DOUBLE, 0) / 100 AS revenue
FROM product_days
WHERE rank <= 10
