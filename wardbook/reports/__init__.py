"""Summary reports, counts and listings for a reporting period, organized by department."""
