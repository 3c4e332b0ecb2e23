"""Date and time expressions. Time zones are explicit, so the session time zone has no effect."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

GRAINS = ("day", "week", "month")
SECONDS_PER_DAY = 86_400

# Minimum and maximum epoch seconds representable with a four-digit year.
_FIRST_SECOND = -62_135_596_800
_LAST_SECOND = 253_402_300_799

_HOUR_AND_MINUTE = r"(?:[01]\d|2[0-3]):[0-5]\d"
_ISO_TIMESTAMP_PATTERN = (
    r"^(?!0000)\d{4}-\d{2}-\d{2}"
    rf"(?:[T ]{_HOUR_AND_MINUTE}:[0-5]\d(?:\.\d+)?(?:Z|[+-]{_HOUR_AND_MINUTE})?)?\z"
)


def _local_epoch_seconds(timestamp: Column | str, zone: str) -> Column:
    """Return the wall-clock time in ``zone`` as seconds since 1970-01-01."""
    return F.unix_seconds(
        timestamp if zone == "UTC" else F.from_utc_timestamp(timestamp, zone)
    )


def local_day(
    timestamp: Column | str, zone: str = "UTC", shift: timedelta = timedelta()
) -> Column:
    """Return the timestamp's date in ``zone``, after adding ``shift`` to the local time."""
    seconds = _local_epoch_seconds(timestamp, zone)
    if shift:
        seconds = seconds + int(shift.total_seconds())
    return F.date_from_unix_date(F.floor(seconds / SECONDS_PER_DAY).cast("int"))


def local_hour(timestamp: Column | str, zone: str) -> Column:
    """Return the timestamp's hour of day in ``zone``."""
    return (F.pmod(_local_epoch_seconds(timestamp, zone), SECONDS_PER_DAY) / 3600).cast(
        "int"
    )


def bucket_start(day: Column, grain: str) -> Column:
    """Truncate ``day`` to the start of its day, week (Monday) or month."""
    if grain not in GRAINS:
        raise ValueError(f"grain must be one of {GRAINS}, got {grain!r}")
    return day if grain == "day" else F.trunc(day, grain)


def local_month(timestamp: Column | str, zone: str = "UTC") -> Column:
    """Return the first day of the timestamp's month in ``zone``."""
    return bucket_start(local_day(timestamp, zone), "month")


def local_week(timestamp: Column | str, zone: str = "UTC") -> Column:
    """Return the Monday of the timestamp's week in ``zone``."""
    return bucket_start(local_day(timestamp, zone), "week")


def bucket_range(first_day: Column, last_day: Column, grain: str) -> Column:
    """Return the start dates of all buckets covering ``first_day`` to ``last_day``, inclusive."""
    return F.sequence(
        bucket_start(first_day, grain), last_day, F.expr(f"interval 1 {grain}")
    )


def time_slot(timestamp: Column | str, width: timedelta) -> Column:
    """Return the index of the tumbling window of size ``width`` that contains the timestamp."""
    return F.floor(F.unix_seconds(timestamp) / int(width.total_seconds()))


def slot_start(timestamp: Column | str, width: timedelta) -> Column:
    """Return the start of the tumbling window of size ``width`` that contains the timestamp."""
    return F.timestamp_seconds(time_slot(timestamp, width) * int(width.total_seconds()))


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def shift_timestamp(timestamp: Column | str, duration: timedelta) -> Column:
    """Add an exact ``duration`` to a timestamp, regardless of clock changes such as DST."""
    return F.timestamp_micros(F.unix_micros(timestamp) + to_micros(duration))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed microseconds from ``start`` to ``end``."""
    return F.unix_micros(end) - F.unix_micros(start)


def micros_to_seconds(microseconds: Column) -> Column:
    """Convert microseconds to seconds, rounding toward negative infinity."""
    return F.unix_seconds(F.timestamp_micros(microseconds))


def start_of_day(day: Column, zone: str) -> Column:
    """Return the timestamp at which ``day`` begins in ``zone``."""
    wall_clock = F.timestamp_seconds(F.unix_date(day).cast("long") * SECONDS_PER_DAY)
    return F.to_utc_timestamp(wall_clock, zone)


def format_epoch_seconds(seconds: Column) -> Column:
    """Format epoch seconds as ``yyyy-MM-dd HH:mm:ss`` in UTC; null outside years 1 to 9999."""
    timestamp = F.timestamp_add(
        "SECOND", seconds, F.expr("timestamp_ntz'1970-01-01 00:00:00'")
    )
    return F.when(
        seconds.between(_FIRST_SECOND, _LAST_SECOND), timestamp.cast("string")
    )


def format_local_timestamp(timestamp: Column | str, zone: str = "UTC") -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss`` in ``zone``, truncating fractional seconds."""
    return format_epoch_seconds(_local_epoch_seconds(timestamp, zone))


def parse_iso_timestamp(column: str, zone: str) -> Column:
    """Parse ISO 8601 strings as timestamps, returning null for incomplete or invalid values.

    Date-only values mean midnight, and values without an offset are local to ``zone``. The format
    is validated first because Spark's cast also accepts padded or year-only strings. The offset is
    applied manually because the cast rejects offsets greater than 18 hours.
    """
    is_date = f"length({column}) = length('yyyy-MM-dd')"
    sign, hours, minutes = (
        f"substr({column}, {substr_args})"
        for substr_args in ("-6, 1", "-5, 2", "-2, 2")
    )
    has_offset = f"not {is_date} and {sign} in ('+', '-')"
    local_part = f"""case
        when {is_date} then {column} || 'T00:00:00'
        when {has_offset} then left({column}, length({column}) - length('+HH:mm'))
        else replace({column}, 'Z')
    end"""
    offset_minutes = f"if({has_offset}, int({sign} || '1') * (int({hours}) * 60 + int({minutes})), 0)"
    local_micros = f"unix_micros(try_cast({local_part} || 'Z' as timestamp))"
    parsed_as_utc = F.expr(
        f"timestamp_micros({local_micros} - {offset_minutes} * 60000000L)"
    )
    return (
        F.when(~F.col(column).rlike(_ISO_TIMESTAMP_PATTERN), None)
        .when(F.expr(f"{has_offset} or endswith({column}, 'Z')"), parsed_as_utc)
        .otherwise(F.to_utc_timestamp(parsed_as_utc, zone))
    )


def format_report_date(day: Column | str) -> Column:
    """Format a date as ``MM-dd-yyyy``, the report table's date format."""
    return F.date_format(day, "MM-dd-yyyy")


def parse_report_date(text: Column) -> Column:
    """Parse a report date; null unless it is a valid date in exactly ``MM-dd-yyyy`` format."""
    iso_date = F.concat_ws("-", F.substring(text, 7, 4), F.substring(text, 1, 5))
    return F.when(
        text.rlike(r"^\d{2}-\d{2}-(?!0000)\d{4}\z"), iso_date.try_cast("date")
    )
