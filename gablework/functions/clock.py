"""Time arithmetic on UTC ``timestamp_ntz`` values, independent of the session time zone."""

from __future__ import annotations

from datetime import datetime, timezone

# Timestamp of the marketplace export. Jobs use it as the default "now" so that results are
# reproducible; pass ``utc_now()`` for live data.
EXPORT_TIME = datetime(2024, 2, 15, 12, 0, 0)

SECONDS_PER_DAY = 86_400


def utc_now() -> datetime:
    """Return the current UTC time, truncated to seconds."""
    return datetime.now(timezone.utc).replace(tzinfo=None, microsecond=0)


def timestamp_literal(dt: datetime) -> str:
    """Format ``dt`` as a UTC literal with second precision. Naive datetimes are treated as UTC."""
    if dt.tzinfo is not None:
        dt = dt.astimezone(timezone.utc).replace(tzinfo=None)
    return f"TIMESTAMP_NTZ '{dt.isoformat(sep=' ', timespec='seconds')}'"


def seconds_between(start: str, end: str) -> str:
    """Return ``end - start`` in whole seconds. Avoids ``timestampdiff``, which uses local time."""
    return f"CAST(({end}) - ({start}) AS BIGINT)"


def add_seconds(timestamp: str, seconds: str | int) -> str:
    """Add a positive or negative number of seconds to ``timestamp``."""
    return f"({timestamp} + ({seconds}) * INTERVAL 1 SECOND)"


def time_bucket(timestamp: str, bucket_seconds: int) -> str:
    """Return the index of the ``bucket_seconds``-wide bucket containing ``timestamp``."""
    return f"floor({seconds_between(timestamp_literal(datetime(1970, 1, 1)), timestamp)} / {bucket_seconds})"


def month_number(timestamp: str) -> str:
    """Return the month index of ``timestamp``, counted from January of year 0."""
    return f"(year({timestamp}) * 12 + month({timestamp}) - 1)"


def month_start_date(month_index: str) -> str:
    """Return the first day of the month for an index produced by ``month_number``."""
    return f"make_date(int(floor({month_index} / 12)), pmod({month_index}, 12) + 1, 1)"
