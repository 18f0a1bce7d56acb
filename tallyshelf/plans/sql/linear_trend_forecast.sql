SELECT product_id, forecast_date, lr_forecast_units FROM forecasts
