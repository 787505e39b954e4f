"""Default parameters for the predefined queries."""

import datetime as dt

ZONE = "America/New_York"

RUN_EPOCH = 1762189200  # Monday 2025-11-03, noon
RUN_DATE = dt.date(2025, 10, 27)
WEEK_NUMBER = 42
WEEK_YEAR = 2025
AS_OF_EPOCH = 1748750400  # 2025-06-01, midnight
REPORT_CUT_OFF = 1761537600  # Monday 2025-10-27, midnight

PAGE_SIZE = 5_000
RETENTION_DAYS = 365

HISTORY_TRAINING_END = 1756699200  # Monday 2025-09-01, midnight
FIRST_FORECAST_WEEK = dt.date(2025, 9, 1)
POLL_TRAINING_END = 1762900000  # 2025-11-11, late afternoon

# This salt is public and provides no security. The CLI requires a salt from the settings file.
DEMO_SALT = "shelf-demo-salt"
