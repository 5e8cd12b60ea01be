"""Epoch arithmetic and timestamp formatting and parsing.

Spark's ``date_format``, ``date_trunc`` and ``to_date`` depend on the session time zone, including daylight saving.
These functions use epoch values and ``timestamp_ntz`` instead, so results are consistent across sessions.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    concat_ws,
    day,
    dayname,
    lit,
    lpad,
    monthname,
    pmod,
    substring_index,
    timestamp_add,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    when,
    window,
    year,
)

from facetide.settings import Windowing

MICROS = 1_000_000
MINUTE = 60
HOUR = 3_600
DAY = 86_400
UTC = "+00:00"

# Epoch values at or above this limit (year 2286) are treated as invalid, usually milliseconds passed as seconds.
EPOCH_LIMIT = 10_000_000_000

_UTC_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:[0-5]\d UTC\z"


def is_plausible_epoch(seconds: Column) -> Column:
    """Check whether epoch seconds are in ``[0, EPOCH_LIMIT)``, returning false for NaN."""
    return (seconds >= 0) & (seconds < EPOCH_LIMIT)


def to_epoch(instant: Column) -> Column:
    """Convert a timestamp to fractional epoch seconds."""
    return unix_micros(instant) / float(MICROS)


def truncate_epoch(seconds: Column) -> Column:
    """Truncate to whole seconds; null if out of range. Used to assign faces to windows: 29.9 becomes 29."""
    return when(is_plausible_epoch(seconds), seconds.try_cast("long"))


def round_epoch(seconds: Column) -> Column:
    """Round half up to whole seconds; null if out of range. Used for upload times in reports: 29.5 becomes 30."""
    return when(is_plausible_epoch(seconds), F.round(seconds).try_cast("long"))


def event_time(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp truncated to the second; null if out of range."""
    return timestamp_seconds(truncate_epoch(seconds))


def add_seconds(instant: Column, seconds: Column | int) -> Column:
    """Add whole seconds to a timestamp."""
    return timestamp_micros(unix_micros(instant) + lit(seconds).cast("long") * MICROS)


def micros_between(start: Column, end: Column) -> Column:
    """Return the microseconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return unix_micros(end) - unix_micros(start)


def floor_time(instant: Column, step_seconds: int) -> Column:
    """Floor a timestamp to the start of its epoch-aligned interval, such as the UTC hour or day."""
    seconds = unix_seconds(instant)
    return timestamp_seconds(seconds - pmod(seconds, lit(step_seconds)))


def time_window(instant: Column, windowing: Windowing) -> Column:
    """Return Spark's ``window`` struct for a timestamp. Sliding windows produce one row per matching window."""
    slide = windowing.step_seconds
    offset = windowing.offset_seconds % slide
    return window(
        instant,
        f"{windowing.size_seconds} seconds",
        f"{slide} seconds",
        f"{offset} seconds",
    )


def offset_seconds(offset: str) -> int:
    """Parse an offset like ``+03:00`` into seconds east of UTC."""
    match = re.fullmatch(r"([+-])([01]\d):([0-5]\d)", offset)
    if not match:
        raise ValueError(f"expected an offset like '+03:00', got {offset!r}")
    sign, hours, minutes = match.groups()
    return int(sign + hours) * HOUR + int(sign + minutes) * MINUTE


def _to_local_timestamp(instant: Column, offset: str) -> Column:
    """Convert a timestamp to a local ``timestamp_ntz`` at a fixed UTC offset, truncated to the second."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    return timestamp_add(
        "SECOND", unix_seconds(instant) + offset_seconds(offset), epoch
    )


def date_at(instant: Column, offset: str = UTC) -> Column:
    """Return the date of a timestamp at a fixed UTC offset."""
    return _to_local_timestamp(instant, offset).cast("date")


def format_day(instant: Column, offset: str = UTC) -> Column:
    """Format a timestamp as ``2025-03-10``."""
    return date_at(instant, offset).cast("string")


def format_hour(instant: Column, offset: str = UTC) -> Column:
    """Format a timestamp as ``2025-03-10 18``."""
    return substring_index(_to_local_timestamp(instant, offset).cast("string"), ":", 1)


def format_utc(instant: Column) -> Column:
    """Format a timestamp as ``2025-03-10 18:00:30 UTC``."""
    return concat(_to_local_timestamp(instant, UTC).cast("string"), lit(" UTC"))


def format_utc_micros(instant: Column) -> Column:
    """Format a timestamp as ``2025-03-10 18:00:30.000000 UTC``."""
    fraction = lpad(pmod(unix_micros(instant), lit(MICROS)).cast("string"), 6, "0")
    return concat(
        _to_local_timestamp(instant, UTC).cast("string"),
        lit("."),
        fraction,
        lit(" UTC"),
    )


def format_with_offset(instant: Column, offset: str) -> Column:
    """Format a timestamp as ``2025-03-10 21:00:30+03``, including the offset's minutes only if nonzero."""
    return concat(
        _to_local_timestamp(instant, offset).cast("string"),
        lit(offset.removesuffix(":00")),
    )


def format_ctime(instant: Column, offset: str) -> Column:
    """Format a timestamp as ``Sun Mar  9 21:00:30 2025``, with English names and a space-padded day."""
    local_ts = _to_local_timestamp(instant, offset)
    local_date = local_ts.cast("date")
    parts = (
        dayname(local_date),
        monthname(local_date),
        lpad(day(local_date).cast("string"), 2, " "),
        substring_index(local_ts.cast("string"), " ", -1),
        year(local_date).cast("string"),
    )
    return when(instant.isNotNull(), concat_ws(" ", *parts))


def parse_utc(text: Column) -> Column:
    """Parse a timestamp written by ``format_utc``. Return null for other formats and invalid dates."""
    return when(text.rlike(_UTC_PATTERN), text.try_cast("timestamp"))
