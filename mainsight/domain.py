"""Key columns, thresholds and defaults shared across the library."""

from datetime import date, datetime, timedelta

# Key columns for a signal, a time series point, a network or area at a timestamp, and a
# candidate pressure model.
SIGNAL_KEYS = ["network_id", "signal_name"]
SIGNAL_TIME_KEYS = [*SIGNAL_KEYS, "ts"]
NETWORK_TIME_KEYS = ["network_id", "ts"]
AREA_TIME_KEYS = ["area_id", "ts"]
FIT_KEYS = ["point_id", "station_id", "regime"]

QUARTER_HOUR = timedelta(minutes=15)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# Facts with an earlier booking date are not extracted.
EXTRACT_START = date(2022, 7, 1)

# Default time range for models; both bounds are exclusive.
MODEL_PERIOD = (datetime(2000, 1, 1), datetime(2100, 1, 1))

# Plausible pressure range in kPa; both bounds are inclusive.
MIN_PRESSURE = 100
MAX_PRESSURE = 600

# A healthy sensor reports once a minute.
TARGET_READINGS_PER_HOUR = 60

# Differences below this tolerance are treated as floating-point error.
ZERO_TOLERANCE = 1e-9

# A modelled pressure must cross a limit by more than this, in kPa, to count as a violation.
PRESSURE_MARGIN = 1e-6
