"""Timestamp windowing, formatting and parsing, in UTC regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    from_utc_timestamp,
    lit,
    lpad,
    nullif,
    pmod,
    timestamp_add,
    timestamp_micros,
    timestamp_seconds,
    translate,
    try_to_timestamp,
    unix_micros,
    unix_seconds,
    when,
)

from hailgrid.functions.columns import ColumnOrName, full_match, memoized

WINDOW_SECONDS = 120
HOUR_SECONDS = 3600
DAY_SECONDS = 86400

# Timestamp formats: a datetime pattern, and a regex that the text must match in full.
PICKUP_TIME_FORMAT = ("MM/dd/yyyy HH:mm", r"\d\d/\d\d/(?!0000)\d{4} \d\d:\d\d")
EVENT_TIME_FORMAT = (
    "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
    r"(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?",
)


def timestamp_literal(epoch_seconds: int) -> Column:
    return timestamp_seconds(lit(epoch_seconds))


def add_seconds(time: ColumnOrName, seconds: int) -> Column:
    return timestamp_micros(unix_micros(time) + seconds * 1_000_000)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return `end` minus `start` in fractional seconds."""
    return (unix_micros(end) - unix_micros(start)) / 1e6


@memoized
def floor_time(time: ColumnOrName, seconds: int) -> Column:
    """Round `time` down to a multiple of `seconds` since the epoch."""
    epoch_seconds = unix_seconds(time)
    return timestamp_seconds(epoch_seconds - pmod(epoch_seconds, lit(seconds)))


@memoized
def batch_time_of(time: ColumnOrName) -> Column:
    """Return the end of the dispatch window containing `time`: its earliest eligible batch time."""
    return add_seconds(floor_time(time, WINDOW_SECONDS), WINDOW_SECONDS)


@memoized
def hour_of_day(time: ColumnOrName, time_zone: Column | str = "UTC") -> Column:
    """Return the hour of day (0 to 23) in `time_zone`."""
    is_utc = isinstance(time_zone, str) and time_zone == "UTC"
    local_time = time if is_utc else from_utc_timestamp(time, time_zone)
    return (pmod(unix_seconds(local_time), lit(DAY_SECONDS)) / HOUR_SECONDS).cast("int")


@memoized
def iso_text(time: ColumnOrName) -> Column:
    """Format as ISO 8601, e.g. `2024-03-01T00:30:01.250000`, omitting a zero fraction."""
    datetime_text, fraction = _format_timestamp_parts(time)
    return concat_ws(
        ".", translate(datetime_text, " ", "T"), nullif(fraction, lit("000000"))
    )


@memoized
def time_label(time: ColumnOrName) -> Column:
    """Format as a filename-safe label that sorts chronologically, e.g. `20240301-003001-250000`."""
    datetime_text, fraction = _format_timestamp_parts(time)
    return concat(translate(datetime_text, " -:", "-"), lit("-"), fraction)


@memoized
def parse_time(text: ColumnOrName, form: tuple[str, str]) -> Column:
    """Parse text as a UTC timestamp; null unless it is a valid time that exactly matches `form`."""
    pattern, regex = form
    utc_text = when(full_match(text, regex), concat(text, lit("Z")))
    return try_to_timestamp(utc_text, lit(f"{pattern}X"))


def _format_timestamp_parts(time: ColumnOrName) -> tuple[Column, Column]:
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    datetime_text = timestamp_add("SECOND", unix_seconds(time), epoch).cast("string")
    micros = pmod(unix_micros(time), lit(1_000_000))
    return datetime_text, lpad(micros.cast("string"), 6, "0")
