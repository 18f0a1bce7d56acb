SELECT * EXCLUDE (message) FROM alerts
