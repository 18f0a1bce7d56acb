SELECT * EXCLUDE (stock_text) FROM records
