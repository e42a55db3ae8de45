"""Default arguments shared by the jobs."""

from datetime import datetime

# Ages, load times and freshness are time-dependent. Jobs take the time as an argument and default
# to this fixed timestamp for reproducibility; the CLI passes the current time.
RUN_TIME = datetime(2026, 7, 29, 12, 0, 0)
RUN_DATE = RUN_TIME.date()

# Five full games. Below this, the sample is too small for a player's rates to be reliable.
MIN_MINUTES = 450
