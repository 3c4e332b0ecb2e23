"""Event log aggregation, load, timeline and approximation jobs."""
