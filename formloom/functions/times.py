"""TIMESTAMP_NTZ arithmetic that is independent of the session time zone."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400


def timestamp_ntz_literal(value: datetime) -> Column:
    """Return a TIMESTAMP_NTZ literal."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact, signed number of seconds from ``start`` to ``end``."""
    return (end - start).cast("decimal(18,6)")


def epoch_seconds(timestamp: Column) -> Column:
    """Return the number of seconds since the Unix epoch."""
    return seconds_between(timestamp_ntz_literal(datetime(1970, 1, 1)), timestamp)
