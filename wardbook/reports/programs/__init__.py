"""Care program reports: enrollments, states and patient progress."""
