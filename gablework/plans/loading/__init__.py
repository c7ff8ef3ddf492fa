"""Load source rows into a store, with validation, deduplication, ID assignment and recovery."""
