"""Times of the jobs that replay the stored tables.

Those tables end on the last day of 2023, so their jobs run as of the following
night.  A real load or nightly run takes its time from the clock instead.
"""

from __future__ import annotations

import datetime as dt

# Reporting date: ages are whole years on this day.
AS_OF = dt.date(2024, 1, 1)
# Reporting date of a later full refresh.
NEXT_AS_OF = dt.date(2024, 7, 1)
# Stamp of the nightly warehouse load.
LOAD_TS = dt.datetime(2024, 1, 1, 3, 0, 0)
# Stamp of the load of the following batch, a week later.
NEXT_LOAD_TS = dt.datetime(2024, 1, 8, 3, 0, 0)
# Time at which duplicate keys are merged, an hour after the load.
REPAIR_TS = dt.datetime(2024, 1, 1, 4, 0, 0)
# Time the mart refreshes run, half an hour after the load.
REFRESH_TS = dt.datetime(2024, 1, 1, 3, 30, 0)
# Watermark of the previous refresh in the two-run refresh scenario.
PREVIOUS_WATERMARK = dt.datetime(2023, 9, 1, 0, 0, 0)
