"""Business defaults shared by the jobs.

Every job takes these as arguments; the values here are only the defaults.
"""

import datetime as dt

# Reference date that replaces "today" for recency, campaign activity and
# future-dated checks.
AS_OF = dt.date(2025, 1, 1)

# Day from which demand and repurchases are predicted; later orders are unknown.
PLANNING_DATE = dt.date(2024, 10, 1)

# Half-open reporting calendar [start, end).
CALENDAR_START = dt.date(2022, 1, 1)
CALENDAR_END = dt.date(2025, 1, 1)

# Order statuses that do not count towards revenue; matched exactly.
EXCLUDED_STATUSES = ("cancelled", "returned")

# Allowed values of the categorical source columns.
CUSTOMER_SEGMENTS = ("new", "active", "at-risk", "dormant", "vip")
ORDER_STATUSES = ("pending", "processing", "shipped", "delivered", "cancelled", "returned")
CAMPAIGN_CHANNELS = ("email", "social", "search", "display", "affiliate", "direct")

# Days without a counted order after which a customer is no longer active.
ACTIVE_WINDOW_DAYS = 90

# Source freshness thresholds in hours.
FRESHNESS_WARN_HOURS = 24
FRESHNESS_ERROR_HOURS = 48
