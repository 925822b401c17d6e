"""Tables that are updated incrementally as new files arrive."""
