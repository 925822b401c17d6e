"""Data sources and output sinks."""
