SELECT sale_date FROM calendar
