"""UTC timestamp arithmetic.

These helpers operate on epoch microseconds, so results are independent of the session time zone
and need no per-row calendar lookups. Durations are given in seconds.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    date_from_unix_date,
    length,
    lit,
    lpad,
    pmod,
    raise_error,
    substring,
    timestamp_micros,
    timestamp_seconds,
    unix_date,
    unix_micros,
    unix_seconds,
    when,
)

from meterloom.functions.measures import floor_div

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR

_DATE_ONLY_LENGTH = len("2025-09-30")
_UTC_OFFSET_PATTERN = r":\d\d(\.\d+)?[+-]\d\d(:?\d\d)?$"


def floor_timestamp(ts: Column | str, seconds: int) -> Column:
    """Round a timestamp down to a multiple of ``seconds`` since the epoch."""
    micros = unix_micros(ts)
    return timestamp_micros(micros - pmod(micros, lit(seconds * MICROS_PER_SECOND)))


def ceil_timestamp(ts: Column | str, seconds: int) -> Column:
    """Round a timestamp up to a multiple of ``seconds`` since the epoch."""
    micros = unix_micros(ts)
    return timestamp_micros(micros + pmod(-micros, lit(seconds * MICROS_PER_SECOND)))


def truncate_to_hour(ts: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return floor_timestamp(ts, SECONDS_PER_HOUR)


def to_epoch_hours(ts: Column | str) -> Column:
    """Return the number of whole hours since the epoch."""
    return floor_div(unix_seconds(ts), SECONDS_PER_HOUR)


def hour_of_day(ts: Column | str) -> Column:
    """Return the UTC hour of day, from 0 to 23."""
    return pmod(to_epoch_hours(ts), lit(24)).cast("int")


def to_utc_date(ts: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(floor_div(unix_seconds(ts), SECONDS_PER_DAY).cast("int"))


def day_start(day: Column | str) -> Column:
    """Return the timestamp for 00:00 UTC on the given date."""
    return timestamp_seconds(unix_date(day).cast("long") * SECONDS_PER_DAY)


def add_seconds(ts: Column | str, seconds: Column | int) -> Column:
    """Add a whole number of seconds to a timestamp."""
    return timestamp_micros(
        unix_micros(ts) + lit(seconds).cast("long") * MICROS_PER_SECOND
    )


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end - start`` in microseconds."""
    return unix_micros(end) - unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end - start`` in fractional seconds."""
    return micros_between(start, end) / MICROS_PER_SECOND


def whole_seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end - start`` in seconds, after flooring both timestamps to the second."""
    return unix_seconds(end) - unix_seconds(start)


def format_utc_hour(ts: Column | str) -> Column:
    """The instant's UTC hour as text, like ``2025-09-30T07:00:00.000Z``."""
    hour_str = lpad(hour_of_day(ts).cast("string"), 2, "0")
    return concat(
        to_utc_date(ts).cast("string"), lit("T"), hour_str, lit(":00:00.000Z")
    )


def try_parse_timestamp(text: Column) -> Column:
    """Parse an ISO-8601 string, assuming UTC if it has no offset. Return null if invalid."""
    text_with_tz = (
        when(text.endswith("Z") | text.rlike(_UTC_OFFSET_PATTERN), text)
        .when(length(text) == _DATE_ONLY_LENGTH, concat(text, lit("T00:00:00Z")))
        .otherwise(concat(text, lit("Z")))
    )
    # Require a full date, since Spark would fill in defaults for a bare year or time of day.
    return when(substring(text, 8, 1) == "-", text_with_tz.try_cast("timestamp"))


def parse_timestamp(text: Column, label: str) -> Column:
    """Like ``try_parse_timestamp``, but fail on invalid text with an error naming ``label``."""
    error_message = concat(lit(f"unreadable {label}: "), text)
    return coalesce(
        try_parse_timestamp(text), when(text.isNotNull(), raise_error(error_message))
    )
