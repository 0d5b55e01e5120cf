"""Default date parameters for jobs.

Jobs never read the system clock, so results are deterministic for a given extract and dates.
"""

from datetime import date

# The extract date. All earlier months are closed.
AS_OF = date(2026, 6, 15)

# The first month of the income statement and of the hiring reports.
FIRST_MONTH = date(2023, 7, 31)

# The first month of the account scaffold.
SCAFFOLD_FIRST_MONTH = date(2019, 1, 31)

# Deals won on or after this date count as bookings for the current plan.
BOOKINGS_START = date(2025, 7, 1)

# Models are trained on data before this date and evaluated on the rest.
HOLDOUT_START = date(2025, 7, 1)
