"""Extract deduplicated GPS fixes from position records.

A feed repeats a vehicle's last fix in every snapshot until the vehicle sends another, so track
processing starts by deduplicating fixes. A vehicle has at most one fix per millisecond, which bounds
the row count per vehicle and hour regardless of skew in the input.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from steerline.functions import checks
from steerline.functions.clock import HOUR, MILLIS, floor_div
from steerline.operators.ordered import Timeline
from steerline.operators.picking import first_per_group

# Inactivity timeout: a longer gap between a vehicle's fixes ends its trip, visit or session.
MAX_GAP_S = 300


def filter_timely_records(
    positions: DataFrame, usable: Column, *columns: str
) -> DataFrame:
    """Return records that satisfy ``usable`` and have a vehicle id and a fix time within an hour of the poll."""
    timely_records = positions.filter(
        checks.has_vehicle() & checks.is_timely() & usable
    )
    return timely_records.select("codigo", "datahora", "record_id", *columns)


def deduplicate_fixes(records: DataFrame) -> DataFrame:
    """Deduplicate by vehicle and fix time, keeping the lowest ``record_id``."""
    return first_per_group(records, ["codigo", "datahora"], "record_id")


def fixes(positions: DataFrame, usable: Column, *columns: str) -> DataFrame:
    """Return ``codigo``, ``datahora``, ``record_id`` and the given columns for each distinct timely, usable fix."""
    return deduplicate_fixes(filter_timely_records(positions, usable, *columns))


def get_valid_fixes(
    positions: DataFrame, *columns: str, usable: Column | None = None
) -> DataFrame:
    """Return fixes with valid coordinates, including the ``latitude`` and ``longitude`` columns."""
    is_valid = (
        checks.has_valid_position()
        if usable is None
        else checks.has_valid_position() & usable
    )
    return fixes(positions, is_valid, "latitude", "longitude", *columns)


def fix_hour() -> Column:
    """Return the fix time as whole hours since the epoch."""
    return floor_div("datahora", HOUR * MILLIS)


def vehicle_timeline() -> Timeline:
    """Return a timeline keyed by vehicle and ordered by fix time."""
    return Timeline(["codigo"], ["datahora"], fix_hour())


def follows_within(
    earlier: Column, later: Column, max_gap_s: int = MAX_GAP_S
) -> Column:
    """Check whether the ``later`` fix is at most ``max_gap_s`` seconds after the ``earlier`` one."""
    return later["datahora"] - earlier["datahora"] <= max_gap_s * MILLIS


def current_fix_struct(*columns: str) -> Column:
    """Return the current row's fix as a struct matching the ``previous`` and ``next`` structs."""
    return F.struct("datahora", *columns)
