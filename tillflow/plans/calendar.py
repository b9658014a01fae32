"""Default dates for the predefined plans."""

from datetime import date

# The sale day, which the dashboard plans report on.
REPORT_DAY = 20240308

# Train/test split: models are trained on rows before this date and tested on the rest.
TEST_FROM = date(2024, 3, 9)

# Reference date for computing ages and days since the last order.
AS_OF = date(2024, 3, 11)
