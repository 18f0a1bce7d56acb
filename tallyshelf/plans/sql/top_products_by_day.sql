SELECT * FROM day_leaders
