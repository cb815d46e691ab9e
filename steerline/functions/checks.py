"""Data quality predicates for position records. Each returns null or false if a required value is null or NaN."""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from steerline.functions import geo
from steerline.functions.clock import HOUR, MILLIS, floor_div, start_of_day
from steerline.schema import INBOUND, MAX_SPEED_KMH, OUTBOUND


def has_vehicle() -> Column:
    """Check whether the vehicle ID is non-null."""
    return F.col("codigo").isNotNull()


def has_line() -> Column:
    """Check whether the line is non-null."""
    return F.col("linha").isNotNull()


def has_valid_direction() -> Column:
    """Check whether the direction exactly matches ``OUTBOUND`` or ``INBOUND``."""
    return F.col("sentido").isin(OUTBOUND, INBOUND)


def has_valid_position() -> Column:
    """Check whether the coordinates are valid."""
    return geo.is_valid_point(geo.point())


def has_valid_speed() -> Column:
    """Check whether the speed is between 0 and ``MAX_SPEED_KMH``."""
    return F.col("velocidade").between(0, MAX_SPEED_KMH)


def is_stale(tolerance_s: int = HOUR) -> Column:
    """Check whether the fix timestamp is more than ``tolerance_s`` seconds before ``captured_at``."""
    captured_ms_ceil = floor_div(F.unix_micros("captured_at") + 999, 1000)
    return F.col("datahora") < captured_ms_ceil - tolerance_s * MILLIS


def is_future(tolerance_s: int = HOUR) -> Column:
    """Check whether the fix timestamp is more than ``tolerance_s`` seconds after ``captured_at``."""
    return F.col("datahora") > F.unix_millis("captured_at") + tolerance_s * MILLIS


def is_timely(tolerance_s: int = HOUR) -> Column:
    """Check whether the fix is within ``tolerance_s`` of ``captured_at``. Overflow-safe for any ``datahora``."""
    return ~is_stale(tolerance_s) & ~is_future(tolerance_s)


def captured_between(start: date, end: date) -> Column:
    """Match ``captured_at`` to an inclusive UTC date range, using a predicate that Parquet scans can push down."""
    return (F.col("captured_at") >= start_of_day(start)) & (
        F.col("captured_at") < start_of_day(end + timedelta(1))
    )
