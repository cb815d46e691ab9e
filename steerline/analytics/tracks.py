"""Vehicle track analytics: trip segmentation, distances, GPS outlier detection and resampling."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from steerline.analytics.fixes import (
    MAX_GAP_S,
    follows_within,
    get_valid_fixes,
    current_fix_struct,
    vehicle_timeline,
)
from steerline.functions import checks, geo
from steerline.functions.clock import MILLIS, MINUTE, floor_div, utc_day
from steerline.operators.ordered import running_totals, with_neighbours
from steerline.operators.runs import RunRule, count_rows
from steerline.schema import MAX_SPEED_KMH
from steerline.storage.folders import materialize

_COORDINATE_COLUMNS = ("latitude", "longitude")


def speed_kmh(earlier: Column, later: Column) -> Column:
    """Return the implied speed between two fixes in km/h."""
    return (
        geo.distance_m(earlier, later)
        / (later["datahora"] - earlier["datahora"])
        * 3600
    )


def with_adjacent_fixes(fixes: DataFrame, *columns: str) -> DataFrame:
    """Add ``previous`` and ``next`` structs with the adjacent fixes' timestamp, coordinates and given columns."""
    return with_neighbours(
        fixes, vehicle_timeline(), "datahora", *_COORDINATE_COLUMNS, *columns
    )


def same_trip(earlier: Column, later: Column) -> Column:
    """Check whether two adjacent fixes share a line and direction and are within the maximum time gap."""
    is_same_route = (earlier["linha"] == later["linha"]) & (
        earlier["sentido"] == later["sentido"]
    )
    return is_same_route & follows_within(earlier, later)


def get_trip_fixes(positions: DataFrame, *columns: str) -> DataFrame:
    """Return the valid fixes that have a line and a valid direction."""
    return get_valid_fixes(
        positions,
        "linha",
        "sentido",
        *columns,
        usable=checks.has_line() & checks.has_valid_direction(),
    )


def segment_trips(positions: DataFrame) -> DataFrame:
    """Split each vehicle's track into trips at line changes, direction changes and reporting gaps."""
    rule = RunRule(
        vehicle_timeline(),
        ["linha", "sentido", *_COORDINATE_COLUMNS],
        same_trip,
        {"n_fixes": count_rows()},
        legs={"distance_m": geo.distance_m},
    )
    return rule.runs(get_trip_fixes(positions)).select(
        "codigo",
        F.timestamp_millis("first.datahora").alias("started_at"),
        F.timestamp_millis("last.datahora").alias("ended_at"),
        "first.linha",
        "first.sentido",
        "n_fixes",
        "distance_m",
    )


def compute_daily_distance(positions: DataFrame) -> DataFrame:
    """Sum distance and tracked time per vehicle and UTC day, excluding reporting gaps and GPS jumps."""
    prev_fix = F.col("previous")
    fix = current_fix_struct(*_COORDINATE_COLUMNS)
    legs = with_adjacent_fixes(get_valid_fixes(positions)).select(
        "codigo",
        utc_day(F.timestamp_millis("datahora")).alias("day"),
        geo.distance_m(prev_fix, fix).alias("metres"),
        (F.col("datahora") - prev_fix["datahora"]).alias("millis"),
    )
    is_gap = F.col("millis") > MAX_GAP_S * MILLIS
    exceeds_max_speed = ~is_gap & (
        F.col("metres") / F.col("millis") * 3600 > MAX_SPEED_KMH
    )
    return legs.groupBy("codigo", "day").agg(
        F.count("*").alias("n_fixes"),
        F.count_if(is_gap).alias("n_gaps"),
        F.count_if(exceeds_max_speed).alias("n_jumps"),
        F.sum(
            F.when(~is_gap & ~exceeds_max_speed, F.col("metres")).otherwise(0.0)
        ).alias("distance_m"),
        F.sum(F.when(~is_gap & ~exceeds_max_speed, F.col("millis")).otherwise(0)).alias(
            "tracked_ms"
        ),
    )


def is_jump() -> Column:
    """Check whether the speeds to and from a fix exceed the maximum while the speed between its neighbours does not."""
    prev_fix = F.col("previous")
    fix = current_fix_struct(*_COORDINATE_COLUMNS)
    next_fix = F.col("next")
    return (
        (speed_kmh(prev_fix, fix) > MAX_SPEED_KMH)
        & (speed_kmh(fix, next_fix) > MAX_SPEED_KMH)
        & (speed_kmh(prev_fix, next_fix) <= MAX_SPEED_KMH)
    )


def gps_jumps(positions: DataFrame) -> DataFrame:
    """Return single-point GPS outliers with their implied incoming and outgoing speeds."""
    fix = current_fix_struct(*_COORDINATE_COLUMNS)
    return (
        with_adjacent_fixes(get_valid_fixes(positions))
        .filter(is_jump())
        .select(
            "record_id",
            "codigo",
            *_COORDINATE_COLUMNS,
            speed_kmh(F.col("previous"), fix).alias("kmh_in"),
            speed_kmh(fix, F.col("next")).alias("kmh_out"),
        )
    )


def resample_tracks(positions: DataFrame, step_s: int = MINUTE) -> DataFrame:
    """Resample each track at multiples of ``step_s``, interpolating linearly except across reporting gaps."""
    step_ms = step_s * MILLIS
    start_ms = F.col("datahora")
    next_fix = F.col("next")
    end_ms = F.when(
        follows_within(current_fix_struct(), next_fix), next_fix["datahora"] - 1
    ).otherwise(start_ms)
    first_tick = floor_div(start_ms + step_ms - 1, step_ms)
    last_tick = floor_div(end_ms, step_ms)
    ticks = F.when(first_tick <= last_tick, F.sequence(first_tick, last_tick))

    elapsed_ms = F.col("tick") * step_ms - start_ms
    fraction = elapsed_ms / (next_fix["datahora"] - start_ms)
    return (
        with_adjacent_fixes(get_valid_fixes(positions, "linha"))
        .withColumn("tick", F.explode(ticks))
        .select(
            "codigo",
            F.timestamp_millis(F.col("tick") * step_ms).alias("minute_at"),
            *(
                F.when(
                    elapsed_ms > 0,
                    F.col(axis) + (next_fix[axis] - F.col(axis)) * fraction,
                )
                .otherwise(F.col(axis))
                .alias(axis)
                for axis in _COORDINATE_COLUMNS
            ),
            "linha",
            (elapsed_ms > 0).alias("interpolated"),
        )
    )


def drop_jumps(fixes: DataFrame) -> DataFrame:
    """Filter out single-point GPS outliers."""
    return (
        with_adjacent_fixes(fixes)
        .filter(~F.coalesce(is_jump(), F.lit(False)))
        .select(*fixes.columns)
    )


def assign_trip_numbers(fixes: DataFrame, *trip_keys: str) -> DataFrame:
    """Add a per-vehicle ``trip_no`` and ``odometer_m``, the cumulative distance of legs within trips.

    A trip ends at a turn (a change in any ``trip_keys`` column) or at a reporting gap.
    ``after_turn`` flags the first fix after a turn; on the last fix before a turn, ``turn`` holds the next fix.
    """
    prev_fix = F.col("previous")
    fix = current_fix_struct(*_COORDINATE_COLUMNS, *trip_keys)
    next_fix = F.col("next")

    def has_same_trip_keys(other: Column) -> Column:
        return F.struct(*(other[name].alias(name) for name in trip_keys)) == F.struct(
            *trip_keys
        )

    within_max_gap = F.coalesce(follows_within(prev_fix, fix), F.lit(False))
    continues_trip = within_max_gap & has_same_trip_keys(prev_fix)
    flagged_fixes = with_adjacent_fixes(fixes, *trip_keys).select(
        *fixes.columns,
        (within_max_gap & ~continues_trip).alias("after_turn"),
        F.when(
            follows_within(fix, next_fix) & ~has_same_trip_keys(next_fix), next_fix
        ).alias("turn"),
        (~continues_trip).cast("int").alias("trip_no"),
        F.when(continues_trip, geo.distance_m(prev_fix, fix))
        .otherwise(0.0)
        .alias("odometer_m"),
    )
    increments = {name: F.col(name) for name in ("trip_no", "odometer_m")}
    return running_totals(
        materialize(flagged_fixes, "legs"), vehicle_timeline(), **increments
    )


def is_complete() -> Column:
    """Return an aggregate expression that checks whether a numbered trip both starts and ends at a turn."""
    return (F.bool_or("after_turn") & (F.count("turn") > 0)).alias("is_complete")
