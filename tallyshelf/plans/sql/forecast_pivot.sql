SELECT * FROM forecast_matrix
