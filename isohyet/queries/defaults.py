"""Default dates and variables for queries."""

from datetime import date

from isohyet.analytics.cells import Variable
from isohyet.plans.requests import RunRequest

AS_OF = date(2025, 1, 15)

# Covers every dataset, variable and scene across all published days.
FULL_BACKFILL_REQUEST = RunRequest(AS_OF, from_start=True)
RECENT_DAYS_REQUEST = RunRequest(
    AS_OF, first_day=date(2024, 12, 28), final_day=date(2025, 1, 12)
)

RAIN = Variable("mizzle", "rain")
NEW_EDITION_RAIN = Variable("mizzle-v2", "rain_gauge")
HIGH_TEMPERATURE = Variable("embra", "temp_high")
MEAN_TEMPERATURE = Variable("aerum", "temp_mean")
REANALYSIS_RAIN = Variable("aerum", "rain_sum")
SOLAR_RADIATION = Variable("aerum", "solar_sum")
