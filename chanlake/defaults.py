"""Default parameters of the jobs, in one place.

Reports that depend on "now" take an ``as_of`` time instead of reading the clock,
so that a rerun gives the same answer. The default is the close of the collection
window the warehouse was loaded for.
"""

import datetime as dt

# Report time used when a job is run without an explicit as_of.
DEFAULT_AS_OF = dt.datetime(2024, 6, 1, 0, 0, 0)
# Trailing window of the activity and trend reports, in days.
DEFAULT_DAYS = 7
# Channel reported on by the single-channel reports when none is named.
DEFAULT_CHANNEL = "addis_pharma_hub"
# Search text of the search reports when none is given.
DEFAULT_QUERY = "birr"
# Channel list collected by the collection jobs when none is named.
DEFAULT_LIST_ID = 18
# Posts kept per channel by the collection jobs.
DEFAULT_COLLECT_LIMIT = 1000
# Lake day folder loaded by the single-day jobs when none is named.
DEFAULT_DAY = "2024-06-29"
# Message ids per separately written range of the raw table.
DEFAULT_RANGE_WIDTH = 1_000_000
