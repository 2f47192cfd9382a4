"""Models trained on silver orders. Predictive models train only on orders before a cutoff date."""

from datetime import date

# Default train/test cutoff. Orders on or after this date are held out for testing.
CUTOFF_DATE = date(2024, 10, 1)
