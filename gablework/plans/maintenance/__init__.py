"""Maintenance jobs that create, truncate, transfer, repair and prune entire databases."""
