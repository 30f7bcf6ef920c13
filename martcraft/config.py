"""Shop vocabulary and business thresholds, kept in one place.

Every job takes these as parameters with the defaults below, so a deployment
with other currencies or calendars overrides them without code changes.
"""

from __future__ import annotations

import datetime as dt

# Order statuses that count as a real sale in the SQL marts.
VALID_ORDER_STATUSES = ("completed", "shipped", "to_ship")

# Fixed as-of date of the shop's reporting calendar.
DEFAULT_AS_OF = dt.date(2026, 7, 31)

# First day of the incremental batch used by the table-maintenance jobs.
DEFAULT_BATCH_START = dt.date(2026, 4, 1)

# Membership levels in their display order.
MEMBERSHIP_LEVELS = ("regular", "bronze", "silver", "gold", "diamond")

# The eight quartile-RFM segment names, in report order.
RFM_SEGMENTS = (
    "important_value", "important_develop", "important_keep", "important_retain",
    "general_value", "general_develop", "general_keep", "general_retain",
)

# Age bands: (label, lower bound exclusive, upper bound inclusive).
AGE_GROUPS = (
    ("<18", 0, 18), ("18-25", 18, 25), ("26-35", 25, 35), ("36-45", 35, 45),
    ("46-55", 45, 55), ("56-65", 55, 65), (">65", 65, 200),
)

# Weekday names, Monday = 0.
WEEKDAY_NAMES = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")
