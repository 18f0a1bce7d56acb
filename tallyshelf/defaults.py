"""Default business settings for operators and jobs. Callers can override them."""

from datetime import timedelta

LOOKBACK_DAYS = 90
HORIZON_DAYS = 7
AVERAGE_DAYS = 7
TOP_PRODUCTS = 10
Z_THRESHOLD = 3.0
LOW_STOCK_THRESHOLD = 10
TARGET_FILE_BYTES = 128 << 20

# Placeholder addresses for the report email.
REPORT_SENDER = "analytics@example.com"
REPORT_RECIPIENT = "manager@example.com"

# Allowed lateness for order lines after the end of a day, since its report runs at 23:00 the next day.
REPORT_DELAY = timedelta(hours=23)
