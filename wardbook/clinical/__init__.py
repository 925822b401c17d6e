"""Canonical definitions for interpreting the medical record, shared by all reports."""
