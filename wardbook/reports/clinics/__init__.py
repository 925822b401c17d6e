"""Reports for the child welfare, eye and chronic disease clinics."""
