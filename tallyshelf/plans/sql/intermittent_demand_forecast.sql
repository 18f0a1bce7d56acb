SELECT product_id, count(*)::INT AS demand_days,
       list_reduce(list(y::DOUBLE ORDER BY x), lambda old, new: old + (new - old) / 10) AS demand_size,
       list_reduce(list(gap::DOUBLE ORDER BY x), lambda old, new: old + (new - old) / 10)
           AS demand_interval,
       demand_size / demand_interval AS daily_forecast
FROM (SELECT *, x - lag(x, 1, -1) OVER (PARTITION BY product_id ORDER BY x) AS gap
      FROM demand
      WHERE y > 0)
GROUP BY product_id
