"""Inpatient reports: census, bed occupancy, activity, work lists and discharge summaries."""
