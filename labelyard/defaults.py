"""Default values for job parameters."""

from datetime import UTC, date, datetime

# Projects included in the daily label export.
PROJECT_IDS = (32, 34)

# Jobs never read the system clock, so reruns for any date are reproducible.
RUN_DATE = date(2024, 5, 28)

# Arrival-time cutoffs that split the job change feed into batches.
FEED_CUTOFFS = (datetime(2024, 6, 2, tzinfo=UTC),)

# Target timestamps for successive label table refreshes. None means the latest commit.
REFRESH_TIMESTAMPS = (datetime(2024, 6, 2, tzinfo=UTC), None)
