"""Default job settings. Library code never reads the system clock; every job takes its as-of time as a parameter."""

from datetime import datetime, timezone

# Default as-of timestamp for the named queries.
DEFAULT_CLOCK = datetime(2025, 3, 14, 14, tzinfo=timezone.utc)

MODEL_NAME = "aqi_forecast"
SEED = 42

BACKFILL_DAYS = 90
INGEST_HISTORY_HOURS = 200
FORECAST_DAYS = 3
DASHBOARD_HISTORY_DAYS = 3
EXPLANATION_SAMPLE_SIZE = 500
