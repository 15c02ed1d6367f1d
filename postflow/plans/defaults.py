"""Default dates and timestamps for plans, based on an outage in November 2016."""

from datetime import UTC, date, datetime

# Time range of the posts the consumer lost (both bounds exclusive).
OUTAGE_LO_MS = 1478716200000
OUTAGE_HI_MS = 1479282255000
OUTAGE_END = datetime(2016, 11, 16, 7, 44, 15, tzinfo=UTC)

# Time range crossing a month boundary (both bounds exclusive).
SPAN_LO_MS = 1477945800000
SPAN_HI_MS = 1478088900000

# Start of the log's retention period; older data in the stores can be archived.
LOG_START = datetime(2016, 11, 7, tzinfo=UTC)
ARCHIVE_BEFORE = date(2016, 11, 7)

# Date range to restore from the archive (both bounds inclusive).
RESTORE_FIRST = date(2016, 9, 30)
RESTORE_LAST = date(2016, 10, 24)

FORECAST_FROM = datetime(2016, 11, 18, tzinfo=UTC)
FORECAST_UNTIL = datetime(2016, 11, 21, tzinfo=UTC)

# Starting at this time, the re-keyed table is populated from the log.
CUT_OVER = datetime(2016, 11, 19, 12, tzinfo=UTC)
