"""UTC date and time arithmetic, computed on epoch values to be independent of the session time zone."""

from datetime import UTC, date, datetime, time

from pyspark.sql import Column
from pyspark.sql.functions import (
    bit_or,
    call_function,
    concat,
    date_from_unix_date,
    expr,
    floor,
    get,
    lit,
    lpad,
    month,
    pmod,
    replace,
    timestamp_add,
    timestamp_seconds,
    unix_date,
    unix_micros,
    unix_seconds,
    weekday,
    when,
    year,
)

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR
MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = SECONDS_PER_HOUR * MICROS_PER_SECOND
MICROS_PER_DAY = SECONDS_PER_DAY * MICROS_PER_SECOND
HOURS_PER_BLOCK = 1024

# Epoch seconds of 0001-01-01T00:00:00Z and 9999-12-31T23:59:59Z.
MIN_EPOCH_SECONDS = -62_135_596_800
MAX_EPOCH_SECONDS = 253_402_300_799

# French weekday names, Monday first.
WEEKDAYS = ("Lundi", "Mardi", "Mercredi", "Jeudi", "Vendredi", "Samedi", "Dimanche")

ISO_TIMESTAMP_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)\z"
)


def is_valid_epoch(seconds: Column) -> Column:
    """Return whether epoch seconds fall in the years 1 to 9999."""
    return seconds.between(MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS)


def from_epoch(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp, or null outside the years 1 to 9999."""
    return when(is_valid_epoch(seconds), timestamp_seconds(seconds))


def epoch_hour(timestamp: Column | str) -> Column:
    """Return the number of hours since the Unix epoch, rounded down."""
    return floor(unix_seconds(timestamp) / SECONDS_PER_HOUR)


def epoch_day(timestamp: Column | str) -> Column:
    """Return the number of UTC days since the Unix epoch, rounded down."""
    return floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")


def hour_start(hour: Column) -> Column:
    """Convert an `epoch_hour` value to the timestamp at the start of that hour."""
    return timestamp_seconds(hour * SECONDS_PER_HOUR)


def hour_block(hour: Column) -> Column:
    """Bucket epoch hours into multi-week blocks, for operators that process a time series block by block."""
    return floor(hour / HOURS_PER_BLOCK)


def hour_bitmask_agg(hour_of_day: Column | str) -> Column:
    """Aggregate hours of the day into a bitmask. Counting its bits is cheaper than a distinct count."""
    return bit_or(call_function("shiftleft", lit(1), hour_of_day))


def utc_date(timestamp: Column | str) -> Column:
    return date_from_unix_date(epoch_day(timestamp))


def utc_midnight(day: date) -> datetime:
    return datetime.combine(day, time.min, UTC)


def micros_between(start: Column | str, end: Column | str) -> Column:
    return unix_micros(end) - unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the whole seconds from `start` to `end`, rounded toward negative infinity."""
    micros = micros_between(start, end)
    return call_function(
        "div", micros - pmod(micros, lit(MICROS_PER_SECOND)), lit(MICROS_PER_SECOND)
    )


def day_bounds(day: Column | str) -> dict[str, Column]:
    """Return the start and end of a UTC day in epoch seconds. The end equals the start of the next day."""
    start = unix_date(day).cast("bigint") * SECONDS_PER_DAY
    return {"start_epoch": start, "end_epoch": start + SECONDS_PER_DAY}


def calendar_columns(timestamp: Column | str) -> dict[str, Column]:
    """Derive the time dimension's calendar attributes from a timestamp."""
    day = utc_date(timestamp)
    return {
        "date": day,
        "heure": pmod(epoch_hour(timestamp), lit(24)).cast("int"),
        "jour_semaine": get(lit(list(WEEKDAYS)), weekday(day)),
        "est_weekend": weekday(day) >= 5,
        "mois": month(day),
        "annee": year(day),
    }


def format_utc_datetime(timestamp: Column | str) -> Column:
    """Format a timestamp as yyyy-MM-ddTHH:mm:ss in UTC."""
    utc_datetime = timestamp_add(
        "SECOND", unix_seconds(timestamp), expr("TIMESTAMP_NTZ '1970-01-01'")
    )
    return replace(utc_datetime.cast("string"), lit(" "), lit("T"))


def format_iso(timestamp: Column | str) -> Column:
    """Format a timestamp as ISO-8601 with a +00:00 offset, including six-digit microseconds only if nonzero."""
    micros = pmod(unix_micros(timestamp), lit(MICROS_PER_SECOND))
    fraction = when(
        micros > 0, concat(lit("."), lpad(micros.cast("string"), 6, "0"))
    ).otherwise("")
    return concat(format_utc_datetime(timestamp), fraction, lit("+00:00"))


def parse_iso(text: Column) -> Column:
    """Parse an ISO-8601 timestamp ending in Z or an offset. Return null for any other input."""
    return when(text.rlike(ISO_TIMESTAMP_PATTERN), text.try_cast("timestamp"))
