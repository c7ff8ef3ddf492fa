"""Constraint validation and data profiling for stored and incoming rows."""
