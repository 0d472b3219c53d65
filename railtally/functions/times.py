"""Helpers for timestamp strings, ``HH:mm`` times, service dates and time zone conversion.

Nothing here depends on the session time zone. Several built-ins, such as ``date_trunc`` and
``timestampdiff``, convert ``TIMESTAMP_NTZ`` values through that zone, so durations are computed
on integer microseconds instead.
"""

from datetime import date, datetime, timedelta, timezone
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

from railtally.functions.basics import ColumnOrName, as_column, integer_divide
from railtally.schemas import LOCAL_ZONE

UNKNOWN_HHMM = "--:--"

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MINUTES_PER_DAY = 24 * 60
SECONDS_PER_DAY = 60 * MINUTES_PER_DAY

_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d?-\d\d? \d\d?:\d\d?:\d\d?\.\d{1,6}\z"
_DATE_PATTERN = r"\A(?!0000)\d{8}\z"
_HHMM_PATTERN = r"\A(?:[01]\d|2[0-3]):[0-5]\d\z"
_LENIENT_HHMM_PATTERN = r"\A\s*(?:[01]?\d|2[0-3]):[0-5]?\d\z"

# Offsets from 0001-01-01 are never negative, so truncating division equals floor division.
_MIN_TIMESTAMP = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"
_UNIX_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_ONE_MICROSECOND = "INTERVAL '0.000001' SECOND"


def parse_timestamp(text: ColumnOrName) -> Column:
    """Parse a timestamp string such as ``2024-02-12 05:13:00.0``, returning null if invalid.

    Leading zeros are optional, fractional seconds are required, and the date and time must exist.
    """
    text = as_column(text)
    return F.when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def extract_hhmm(text: ColumnOrName, default: str = UNKNOWN_HHMM) -> Column:
    """Extract the ``HH:mm`` display time from a timestamp string.

    Returns ``default`` if the string is too short to contain a time. Longer invalid strings fall
    back to the raw substring at the ``HH:mm`` position.
    """
    text = as_column(text)
    raw_hhmm = F.substring(text, 12, 5)
    # A second colon at position 17 means all earlier fields are zero-padded, so skip parsing.
    is_padded = F.substring(text, 17, 1) == ":"
    return (
        F.when(is_padded, raw_hhmm)
        .when(
            F.length(text) >= 16,
            F.coalesce(format_hhmm(parse_timestamp(text)), raw_hhmm),
        )
        .otherwise(default)
    )


def format_hhmm(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as ``HH:mm``, truncating seconds."""
    return F.substring(as_column(timestamp).cast("string"), 12, 5)


def is_valid_hhmm(text: ColumnOrName) -> Column:
    """Check whether a string is exactly ``HH:mm``, from 00:00 to 23:59."""
    return as_column(text).rlike(_HHMM_PATTERN)


def floor_to_hhmm(text: ColumnOrName) -> Column:
    """Return the greatest ``HH:mm`` lexicographically <= ``text``, or null if there is none.

    A valid time is <= the result if and only if it is <= ``text``, even for malformed input.
    """
    text = as_column(text)
    all_times = [
        f"{hour:02d}:{minute:02d}" for hour in range(24) for minute in range(60)
    ]
    candidates = F.filter(
        F.split(F.lit(" ".join(all_times)), " "), lambda hhmm: hhmm <= text
    )
    return (
        F.when(is_valid_hhmm(text), text)
        .when(text > all_times[-1], all_times[-1])
        .otherwise(F.array_max(candidates))
    )


def minute_of_day(text: ColumnOrName) -> Column:
    """Convert ``HH:mm`` to minutes since midnight, returning null for invalid input."""
    hours = F.substring(text, 1, 2)
    minutes = F.substring(text, 4, 2)
    return F.when(
        is_valid_hhmm(text), hours.try_cast("int") * 60 + minutes.try_cast("int")
    )


def minute_of_day_lenient(text: ColumnOrName) -> Column:
    """Like :func:`minute_of_day`, but allow missing zero padding and leading whitespace."""
    hours, minutes = (
        F.substring_index(text, ":", index).try_cast("int") for index in (1, -1)
    )
    return F.when(as_column(text).rlike(_LENIENT_HHMM_PATTERN), hours * 60 + minutes)


def parse_service_date(text: ColumnOrName) -> Column:
    """Parse a ``yyyyMMdd`` string as a date, returning null if invalid."""
    text = as_column(text)
    iso_date = F.concat_ws("-", text.substr(1, 4), text.substr(5, 2), text.substr(7, 2))
    return F.when(text.rlike(_DATE_PATTERN), iso_date.try_cast("date"))


def service_date(timestamp: ColumnOrName, offset_days: Column | int = 0) -> Column:
    """Format a local timestamp or date as ``yyyyMMdd`` after adding ``offset_days``."""
    day = F.date_add(as_column(timestamp).cast("date"), offset_days)
    return F.replace(day.cast("string"), F.lit("-"))


def to_local(utc_timestamp: ColumnOrName) -> Column:
    """Convert a UTC timestamp to local time."""
    return F.convert_timezone(F.lit("UTC"), F.lit(LOCAL_ZONE), utc_timestamp)


def to_utc(instant: ColumnOrName) -> Column:
    """Convert an instant, such as ``current_timestamp()``, to a UTC ``TIMESTAMP_NTZ``."""
    return F.expr(_UNIX_EPOCH) + F.expr(_ONE_MICROSECOND) * F.unix_micros(instant)


def to_micros(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to microseconds since 0001-01-01. Midnights are multiples of one day."""
    return integer_divide(
        as_column(timestamp) - F.expr(_MIN_TIMESTAMP), F.expr(_ONE_MICROSECOND)
    )


def micros_of_day(timestamp: ColumnOrName) -> Column:
    """Return the microseconds since midnight on the timestamp's date."""
    return to_micros(timestamp) % (SECONDS_PER_DAY * MICROS_PER_SECOND)


def to_seconds(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to seconds since 0001-01-01, truncating fractional seconds."""
    return integer_divide(to_micros(timestamp), MICROS_PER_SECOND)


def from_seconds(seconds: ColumnOrName) -> Column:
    """Convert seconds since 0001-01-01 to a timestamp. The inverse of :func:`to_seconds`."""
    return F.expr(_MIN_TIMESTAMP) + F.lit(timedelta(seconds=1)) * as_column(seconds)


def correct_midnight_rollover(seconds: Column) -> Column:
    """Add 24 hours to a time-of-day difference that is below -12 hours."""
    return F.when(seconds < -SECONDS_PER_DAY // 2, seconds + SECONDS_PER_DAY).otherwise(
        seconds
    )


def correct_overnight_arrival(departure: Column, arrival: Column) -> Column:
    """Add a day to an arrival over 12 hours before departure, which implies a missed rollover."""
    missed_rollover = arrival < departure - F.lit(timedelta(hours=12))
    return F.when(missed_rollover, arrival + F.lit(timedelta(days=1))).otherwise(
        arrival
    )


def utc_literal(instant: datetime) -> Column:
    """Create a UTC ``TIMESTAMP_NTZ`` literal. Naive datetimes are assumed to be in UTC."""
    return F.lit(_to_naive_in_zone(instant, "UTC").isoformat(" ")).cast("timestamp_ntz")


def local_now(instant: datetime | None = None) -> datetime:
    """Return ``instant`` (default: now) as a naive local datetime."""
    return _to_naive_in_zone(instant or datetime.now(timezone.utc), LOCAL_ZONE)


def format_service_date(day: date, offset_days: int = 0) -> str:
    """Format a Python date as ``yyyyMMdd`` after adding ``offset_days``."""
    return f"{day + timedelta(days=offset_days):%Y%m%d}"


def service_date_range(start_ymd: str, end_ymd: str) -> list[str]:
    """Return the service dates from ``start_ymd`` to ``end_ymd``, inclusive."""
    start = date.fromisoformat(start_ymd)
    end = date.fromisoformat(end_ymd)
    return [format_service_date(start, days) for days in range((end - start).days + 1)]


def is_service_date(text: str) -> bool:
    """Check whether a Python string is a valid ``yyyyMMdd`` date."""
    try:
        return date.fromisoformat(text).isoformat().replace("-", "") == text
    except ValueError:
        return False


def _to_naive_in_zone(instant: datetime, zone: str) -> datetime:
    aware = instant if instant.tzinfo else instant.replace(tzinfo=timezone.utc)
    return aware.astimezone(ZoneInfo(zone)).replace(tzinfo=None)
