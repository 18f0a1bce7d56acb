SELECT round_even((100 * coalesce(sum(line_total), 0))::DOUBLE, 0) / 100 AS total_revenue FROM lines
