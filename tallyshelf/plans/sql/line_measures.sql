SELECT line_id, line_total::DOUBLE AS line_total, sale_date FROM lines
