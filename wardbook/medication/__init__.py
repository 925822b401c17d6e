"""Prescription listings, treatment courses, the ward chart, and order entry defaults."""
