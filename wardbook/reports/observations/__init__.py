"""Observation listings, counts and statistics for any question concept."""
