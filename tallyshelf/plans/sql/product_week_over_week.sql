WITH weeks AS (
    SELECT date_trunc('week', sale_date)::DATE AS week_start, product_id, sum(line_total) AS revenue
    FROM lines
    GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY week_start ORDER BY revenue DESC, product_id) AS rank
    FROM weeks
)
SELECT w.week_start, w.product_id, w.revenue::DOUBLE AS revenue, w.rank,
       coalesce(p.revenue, 0)::DOUBLE AS previous_revenue, p.rank AS previous_rank,
       (w.revenue - coalesce(p.revenue, 0))::DOUBLE AS revenue_change
FROM ranked w
LEFT JOIN ranked p ON p.product_id = w.product_id AND p.week_start = w.week_start - 7
