"""Attendance reports: visit counts and listings."""
