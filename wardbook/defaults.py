"""Default dates for jobs. No job reads the system clock, so reruns are reproducible."""

from datetime import date

from wardbook.period import Period

REPORTING_YEAR = Period.year(2019)
REPORTING_MONTHS = tuple(REPORTING_YEAR.months())
TODAY = date(2020, 1, 15)
