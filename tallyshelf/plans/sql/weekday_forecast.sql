SELECT product_id, forecast_date,
       coalesce(CASE WHEN avg(y) > 0
                     THEN avg(y) FILTER (isodow(sale_date) = isodow(forecast_date)) / avg(y) END, 1)
           AS weekday_index,
       greatest(weekday_index * avg(y) FILTER (x >= n - 7), 0) AS forecast_units
FROM (SELECT *, DATE '2025-06-30' + unnest(range(1, 8))::INT AS forecast_date FROM demand)
GROUP BY product_id, forecast_date
