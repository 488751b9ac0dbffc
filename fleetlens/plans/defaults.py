"""Default parameters of the jobs."""

import datetime as dt

AS_OF = "2026-05-05 00:15:00"
EARLIER_AS_OF = "2026-05-04 12:00:00"
RANGE_START = "2026-05-04 06:00:00"
RANGE_END = "2026-05-04 18:00:00"
HOUR_START = "2026-05-04 23:15:00"
HOUR_END = "2026-05-05 00:15:00"
ONE_HOUR = dt.timedelta(hours=1)
TWO_HOURS = dt.timedelta(hours=2)
TOP_K = 10
