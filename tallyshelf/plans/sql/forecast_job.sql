SELECT product_id, product_name, sku, forecast_date, sma_forecast_units, lr_forecast_units,
       recommended_reorder
FROM forecasts
