"""Structured Streaming jobs for continuous ingestion and incrementally updated reports.

Each job has two entry points. One takes any streaming DataFrame and returns a writer for the caller
to start with any trigger. The other, ``stream_*(spark, data_dir)``, replays a stored table through
the job in several micro-batches and returns the final result.

No job uses a watermark, because late data must never be dropped. All jobs resume from their
checkpoint without losing or duplicating rows.
"""
