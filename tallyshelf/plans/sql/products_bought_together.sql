WITH members AS (
    SELECT DISTINCT order_id, product_id FROM recent_lines WHERE quantity > 0
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS orders FROM members
)
SELECT a.product_id,
       row_number() OVER (PARTITION BY a.product_id ORDER BY count(*) DESC, b.product_id)::INT AS rank,
       b.product_id AS companion_id, count(*) AS shared_orders, count(*) / a.orders AS confidence,
       confidence / (b.orders / (SELECT count(DISTINCT order_id) FROM members)) AS lift
FROM counted a
JOIN counted b ON b.order_id = a.order_id AND b.product_id <> a.product_id
GROUP BY a.product_id, b.product_id, a.orders, b.orders
HAVING count(*) >= 2
QUALIFY rank <= 5
