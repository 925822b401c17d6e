"""Load records into reporting tables and refresh derived tables."""
