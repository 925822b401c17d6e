"""Patient dashboard views, computed in batch for all patients."""
