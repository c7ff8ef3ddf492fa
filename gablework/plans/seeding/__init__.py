"""Generate synthetic test databases, either sampled uniformly or modeled on a real database."""
