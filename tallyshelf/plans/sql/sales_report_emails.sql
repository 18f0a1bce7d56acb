SELECT report_date, 'Daily Sales Report — ' || strftime(report_date, '%B %d, %Y') AS subject,
       format(e'Sales of {}\n\nTotal Revenue: ${:,.2f}\nTotal Orders: {}\n',
              report_date, total_revenue, total_orders) AS body
FROM day_summaries
