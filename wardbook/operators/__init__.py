"""Domain-agnostic DataFrame operators used to build the reports."""
