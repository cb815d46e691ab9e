"""Repair records whose errors have an unambiguous correction.

Without repair, swapped coordinates place a bus in the ocean, and a lowercase line is dropped by the
first step's exact-match filter. Expected values for each feed and route are inferred from the records.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from steerline.analytics.catalogue import ROUTE_ID, has_route
from steerline.functions import checks, geo
from steerline.functions.clock import HOUR, MAX_EPOCH_SECOND, MILLIS
from steerline.operators.picking import mode_per_group
from steerline.schema import INBOUND, OUTBOUND
from steerline.storage.folders import materialize

# GPS devices send six decimal places, so a missing decimal point scales a coordinate by this factor.
_MISSING_DECIMAL_SCALE = 1_000_000

_REPAIRABLE_COLUMNS = ("latitude", "longitude", "datahora", "linha", "sentido")


def _is_blank(name: str) -> Column:
    return F.coalesce(F.trim(name), F.lit("")) == ""


def _get_home_cells(positions: DataFrame) -> DataFrame:
    """Return each feed's most frequent one-degree latitude/longitude cell as ``home``."""
    cell = F.struct(
        F.floor("latitude").alias("latitude"), F.floor("longitude").alias("longitude")
    )
    return mode_per_group(
        positions.filter(checks.has_valid_position()).withColumn("home", cell),
        ["feed_id"],
        "home",
    )


def _get_route_defaults(positions: DataFrame) -> DataFrame:
    """Return each route's most frequent line and direction pair as ``way``."""
    valid_records = positions.filter(
        has_route() & ~_is_blank("linha") & checks.has_valid_direction()
    )
    return mode_per_group(
        valid_records.withColumn("way", F.struct("linha", "sentido")), [ROUTE_ID], "way"
    )


def _is_in_home_area(point: Column) -> Column:
    """Check whether a point is valid and lies in its feed's home cell or an adjacent cell."""
    lat_offset, lon_offset = (
        point[axis] - F.col("home")[axis] for axis in ("latitude", "longitude")
    )
    is_nearby = (
        (lat_offset >= -1) & (lat_offset < 2) & (lon_offset >= -1) & (lon_offset < 2)
    )
    return F.coalesce(geo.is_valid_point(point) & is_nearby, F.lit(False))


def _repaired_position() -> Column:
    """Return the first correction that moves an outlier into the home area, with its ``fault``; otherwise null."""
    latitude = F.col("latitude")
    longitude = F.col("longitude")
    candidates = [
        ("swapped", longitude, latitude),
        ("decimal_point", latitude / _MISSING_DECIMAL_SCALE, longitude),
        ("decimal_point", latitude, longitude / _MISSING_DECIMAL_SCALE),
        (
            "decimal_point",
            latitude / _MISSING_DECIMAL_SCALE,
            longitude / _MISSING_DECIMAL_SCALE,
        ),
    ]
    repaired = F.when(_is_in_home_area(geo.point()), None)
    for error_type, lat, lon in candidates:
        candidate = F.struct(
            lat.alias("latitude"),
            lon.alias("longitude"),
            F.lit(error_type).alias("fault"),
        )
        repaired = repaired.when(_is_in_home_area(candidate), candidate)
    return repaired


def _repaired_time() -> Column:
    """Return the fix time in milliseconds if it is timely only when interpreted as epoch seconds; otherwise null."""
    millis = F.when(
        F.col("datahora").between(0, MAX_EPOCH_SECOND), F.col("datahora") * MILLIS
    )
    return F.when(
        ~checks.is_timely()
        & (F.abs(millis - F.unix_millis("captured_at")) <= HOUR * MILLIS),
        millis,
    )


def _repaired_line() -> Column:
    """Return the route's default line if the record's is blank or differs only in case or padding; otherwise null."""
    default_line = F.col("way.linha")
    needs_normalizing = (F.upper(F.trim("linha")) == F.upper(F.trim(default_line))) & (
        F.col("linha") != default_line
    )
    return F.when(_is_blank("linha") | needs_normalizing, default_line)


def _repaired_direction() -> Column:
    """Return the direction with case and padding corrected, the route's default if blank, or null if neither applies."""
    normalized = F.lower(F.trim("sentido"))
    needs_normalizing = (
        normalized.isin(OUTBOUND, INBOUND) & ~checks.has_valid_direction()
    )
    return F.when(needs_normalizing, normalized).when(
        _is_blank("sentido"), F.col("way.sentido")
    )


def repair_records(positions: DataFrame) -> DataFrame:
    """Return all records with repairs applied and listed in a comma-separated ``repairs`` column (empty if unchanged).

    Repair types are ``swapped`` and ``decimal_point`` for positions, ``seconds`` for fix times, ``line`` and
    ``direction``. The lookup tables are materialized first, which avoids shuffling the records if the lookups are small.
    """
    home_cells = materialize(_get_home_cells(positions), "homes")
    route_defaults = materialize(_get_route_defaults(positions), "ways")
    records = positions.join(home_cells, "feed_id", "left").join(
        route_defaults, ROUTE_ID, "left"
    )
    with_repairs = records.withColumns(
        {
            "place": _repaired_position(),
            "seconds": _repaired_time(),
            "line": _repaired_line(),
            "direction": _repaired_direction(),
        }
    )
    repair_columns = dict(
        zip(
            _REPAIRABLE_COLUMNS,
            ("place.latitude", "place.longitude", "seconds", "line", "direction"),
        )
    )
    applied_repairs = (
        F.when(F.col(name).isNotNull(), name)
        for name in ("seconds", "line", "direction")
    )
    return with_repairs.select(
        *(
            (
                F.coalesce(repair_columns[name], name).alias(name)
                if name in repair_columns
                else name
            )
            for name in positions.columns
        ),
        F.concat_ws(",", "place.fault", *applied_repairs).alias("repairs"),
    )
