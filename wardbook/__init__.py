"""Hospital reporting on Spark: statutory reports, listings, patient charts and billing status."""

from wardbook.period import Period
from wardbook.session import build_session
from wardbook.sources.records import Records

__all__ = ["Period", "Records", "build_session"]
