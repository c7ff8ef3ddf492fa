"""Generate, load, audit and report on a real-estate marketplace database with Spark."""

__version__ = "0.1.0"
