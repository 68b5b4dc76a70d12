"""Timestamp expressions: elapsed time, shape checks and calendar checks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from plumbline.functions.text import TIMESTAMP_LAYOUT_PATTERN, TIMESTAMP_SHAPE_PATTERN

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def micros_between(start: Column, end: Column) -> Column:
    """end - start in microseconds as BIGINT; NULL if either side is NULL."""
    return F.timestamp_diff("MICROSECOND", start, end)


def hours_between(start: Column, end: Column) -> Column:
    """end - start in fractional hours (DOUBLE)."""
    return micros_between(start, end) / F.lit(float(MICROS_PER_HOUR))


def as_text(c: Column) -> Column:
    """Timestamp as 'YYYY-MM-DD HH:MM:SS', with '.fraction' only when non-zero.

    Text input passes through unchanged, so one check serves typed and text columns.
    """
    return c.cast("string")


def is_malformed(c: Column) -> Column:
    """True for a non-NULL value whose text does not have the expected shape."""
    return c.isNotNull() & ~as_text(c).rlike(TIMESTAMP_SHAPE_PATTERN)


def has_layout(c: Column) -> Column:
    """Text laid out as 'DDDD-DD-DD DD:DD:DD' with ASCII digits."""
    return c.rlike(TIMESTAMP_LAYOUT_PATTERN)


def is_real_time(c: Column) -> Column:
    """True when laid-out text names a real calendar date and time of day."""
    return c.try_cast("timestamp_ntz").isNotNull()
