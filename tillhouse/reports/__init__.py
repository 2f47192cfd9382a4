"""Business reports over silver orders and customers. All orders are included, regardless of status."""

from datetime import date

# Default as-of date for reports with a lookback period.
REPORT_DATE = date(2025, 1, 1)
