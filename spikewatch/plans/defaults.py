"""Default dates, periods and series for the named queries."""

from datetime import date

AS_OF = date(2025, 7, 28)
MONTHLY_AS_OF = date(2025, 8, 1)
MID_MONTH = date(2025, 7, 14)
ORDERS_AS_OF = date(2000, 2, 28)

# Default series for queries that display a single product or issue type.
PRODUCT = "Zelquorin Core"
ISSUE_TYPE = "Refund Dispute"

# Lookback period in months for historical queries, ending with the as-of month.
REVIEW_MONTHS = 12
# Number of days covered by planning queries, ending with the as-of date.
PLAN_DAYS = 601
