"""Time arithmetic in UTC, independent of the session time zone."""

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
QUARTER_HOUR = 15 * MINUTE
HOUR = 60 * MINUTE
DAY = 24 * HOUR

MILLIS = 1_000
MICROS = 1_000_000

# Inclusive bounds of the years 1 to 9999, in Unix epoch seconds.
MIN_EPOCH_SECOND = -62_135_596_800
MAX_EPOCH_SECOND = 253_402_300_799

# UTC offset used to format timestamps in step outputs.
LOCAL_OFFSET = timedelta(hours=-3)


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def floor_div(value: Column | str, divisor: int) -> Column:
    """Perform integer floor division without an intermediate cast to double."""
    value = _to_column(value)
    return F.call_function("div", value - F.pmod(value, F.lit(divisor)), F.lit(divisor))


def period_no(instant: Column | str, period_s: int) -> Column:
    """Return the index, from the Unix epoch, of the ``period_s``-second period containing a timestamp."""
    return floor_div(F.unix_micros(instant), period_s * MICROS)


def period_start(instant: Column | str, period_s: int) -> Column:
    """Floor a timestamp to the start of its ``period_s``-second period."""
    return F.timestamp_seconds(period_no(instant, period_s) * period_s)


def utc_day(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(period_no(instant, DAY).cast("int"))


def utc_hour(instant: Column | str) -> Column:
    """Return the UTC hour of the day, 0 to 23."""
    return F.pmod(period_no(instant, HOUR), F.lit(24)).cast("int")


def start_of_day(day: date) -> datetime:
    """Return midnight UTC on the given date."""
    return datetime(day.year, day.month, day.day, tzinfo=UTC)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the exact duration from ``start`` to ``end`` in microseconds."""
    return F.unix_micros(end) - F.unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the duration from ``start`` to ``end`` in whole seconds, rounded down."""
    return floor_div(micros_between(start, end), MICROS)


def epoch_ms_to_timestamp(millis: Column | str) -> Column:
    """Convert epoch milliseconds to a timestamp, truncating toward zero to whole seconds.

    Faulty GPS devices send out-of-range values; those outside the years 1 to 9999 return null.
    """
    seconds = F.call_function("div", _to_column(millis), F.lit(MILLIS))
    return F.when(
        seconds.between(MIN_EPOCH_SECOND, MAX_EPOCH_SECOND),
        F.timestamp_seconds(seconds),
    )


def format_utc_offset(offset: timedelta = LOCAL_OFFSET) -> str:
    """Format a fixed UTC offset, e.g. ``-03:00``."""
    hours, minutes = divmod(abs(offset) // timedelta(minutes=1), 60)
    return f"{'-' if offset < timedelta(0) else '+'}{hours:02d}:{minutes:02d}"


def local_text(instant: Column | str, offset: timedelta = LOCAL_OFFSET) -> Column:
    """A whole-second instant written like ``2025-03-10T07:24:01.000-03:00``.

    Null where the local year is not one of 1 to 9999.
    """
    seconds = F.unix_seconds(instant) + int(offset.total_seconds())
    local_timestamp = F.timestamp_add(
        "SECOND", seconds, F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    )
    text = F.replace(local_timestamp.cast("string"), F.lit(" "), F.lit("T"))
    return F.when(
        seconds.between(MIN_EPOCH_SECOND, MAX_EPOCH_SECOND),
        F.concat(text, F.lit(f".000{format_utc_offset(offset)}")),
    )
