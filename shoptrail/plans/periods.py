"""Default date parameters for jobs."""

REPORT_START = "2024-02-06"
REPORT_END = "2024-03-16"

# Start date of the latest batch of actions. Models are trained on data before this date.
LATEST_WEEK = "2024-03-11"

CHURN_START = "2024-03-04"
STREAM_HANDOVER = "2024-03-15"
FORECAST_DAY = "2024-03-17"
BAN_REVIEW = "2024-03-14"
