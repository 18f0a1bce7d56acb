-- The n days from the first to the last recent sale, numbered x = 0..n-1.
SELECT first_day + x::INT AS sale_date, x, n
FROM (SELECT min(sale_date) AS first_day, max(sale_date) - min(sale_date) + 1 AS n,
             unnest(range(n)) AS x
      FROM recent_lines)
