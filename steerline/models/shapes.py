"""Route shape inference from bus GPS tracks.

Fits a principal curve (Hastie and Stuetzle, 1989). Fixes are first binned along the route by the fraction
of their trip completed, and the median coordinates of the bins form a path. Each further pass projects
the fixes onto the latest path. Medians make the fit robust to detours and incorrect route ids.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from steerline.analytics.catalogue import ROUTE_ID, has_route
from steerline.analytics.fixes import get_valid_fixes
from steerline.analytics.tracks import is_complete, assign_trip_numbers, drop_jumps
from steerline.functions import geo
from steerline.operators.picking import mode_per_group, first_per_group
from steerline.storage.folders import materialize

_TRIP_KEYS = ["codigo", "trip_no"]
_POINT_COLUMNS = ["point_no", "latitude", "longitude"]

# Trips that differ from the route's typical length by more than this fraction are treated as truncated or off-route.
_LENGTH_TOLERANCE = 0.25

# How many path points to search in each direction when reassigning a fix.
_SEARCH_RADIUS_POINTS = 3

# Approximate minimum number of fixes per path point. Routes with sparse data get wider point spacing.
_FIXES_PER_POINT = 12

# A path is reported as coarse if its point spacing exceeds this multiple of the requested spacing.
_COARSE_SPACING = 1.5


def _assign_initial_points(points: DataFrame, spacing_m: float) -> DataFrame:
    """Return the fixes of typical full-length trips, each with the index of its initial path point."""
    trips = points.groupBy(ROUTE_ID, *_TRIP_KEYS).agg(
        F.min("odometer_m").alias("start_m"),
        (F.max("odometer_m") - F.min("odometer_m")).alias("length_m"),
        is_complete(),
        F.count("*").alias("n_fixes"),
    )
    trips = trips.filter((F.col("length_m") > 2 * spacing_m) & (F.col("n_fixes") >= 3))
    median_complete_length = F.percentile_approx(
        F.when(F.col("is_complete"), F.col("length_m")), 0.5
    )
    route_lengths = trips.groupBy(ROUTE_ID).agg(
        F.coalesce(median_complete_length, F.max("length_m")).alias("usual_m"),
        F.bool_or("is_complete").alias("any_complete"),
    )
    typical_trips = trips.join(route_lengths, ROUTE_ID).filter(
        (F.col("is_complete") | ~F.col("any_complete"))
        & (F.abs(F.col("length_m") / F.col("usual_m") - 1) <= _LENGTH_TOLERANCE)
    )
    segment_counts = typical_trips.groupBy(ROUTE_ID).agg(
        F.ceil(
            F.least(
                F.max("usual_m") / spacing_m, F.sum("n_fixes") / _FIXES_PER_POINT + 3
            )
        ).alias("steps")
    )
    trip_progress = (F.col("odometer_m") - F.col("start_m")) / F.col("length_m")
    point_index = F.round(trip_progress * F.col("steps")).cast("int").alias("point")
    typical_trip_fixes = points.join(
        typical_trips.join(segment_counts, ROUTE_ID), [ROUTE_ID, *_TRIP_KEYS]
    )
    return typical_trip_fixes.select(
        ROUTE_ID, "record_id", "latitude", "longitude", point_index
    )


def _compute_point_medians(assigned_fixes: DataFrame) -> DataFrame:
    medians = (
        F.percentile_approx(axis, 0.5, 1000).alias(axis)
        for axis in ("latitude", "longitude")
    )
    return assigned_fixes.groupBy(ROUTE_ID, "point").agg(
        *medians, F.count("*").alias("n_fixes")
    )


def _reassign_fixes(
    assigned_fixes: DataFrame, path: DataFrame, max_offset_m: float
) -> DataFrame:
    """Project each fix onto the closest segment near its current point, dropping fixes beyond ``max_offset_m``."""
    route_window = Window.partitionBy(ROUTE_ID).orderBy("point")
    vertex = F.struct("point", "latitude", "longitude")
    segments = path.select(
        ROUTE_ID, vertex.alias("start"), F.lead(vertex).over(route_window).alias("end")
    ).dropna()
    search_range = F.sequence(
        F.col("start.point") - _SEARCH_RADIUS_POINTS,
        F.col("end.point") + _SEARCH_RADIUS_POINTS,
    )
    fraction, offset = geo.project_on_segment(geo.point(), F.col("start"), F.col("end"))
    new_point_index = F.round(
        F.col("start.point") + fraction * (F.col("end.point") - F.col("start.point"))
    ).cast("int")
    candidates = (
        assigned_fixes.join(
            segments.withColumn("point", F.explode(search_range)), [ROUTE_ID, "point"]
        )
        .withColumns({"point": new_point_index, "offset": offset})
        .filter(F.col("offset") <= max_offset_m)
    )
    return first_per_group(
        candidates.select(*assigned_fixes.columns, "offset"),
        ["record_id"],
        "offset",
        "point",
    ).drop("offset")


def _find_terminals(points: DataFrame) -> DataFrame:
    """Estimate each route's end point. Buses report the return route on arrival, so the route has no fixes there."""
    turnarounds = points.filter(F.col("turn").isNotNull()).select(
        ROUTE_ID, "turn.latitude", "turn.longitude"
    )
    return _compute_point_medians(turnarounds.withColumn("point", F.lit(2**31 - 1)))


def infer_route_shapes(
    positions: DataFrame, spacing_m: float = 150, passes: int = 2
) -> DataFrame:
    """Infer each route's path as points in driving order, with its most frequent line and direction.

    ``along_m`` is the distance from the start of the path and ``n_fixes`` is the number of fixes supporting a point.
    Every route id in the input gets a ``status``: ``learned``, or ``coarse`` if it has too few fixes for the
    requested spacing. The ``spacing_m`` column holds the actual spacing. A route with no sufficiently long,
    typical trip gets the status ``no usable trip`` and a single row with a null point.
    """
    fixes = drop_jumps(get_valid_fixes(positions, ROUTE_ID, usable=has_route()))
    points = materialize(
        assign_trip_numbers(fixes, ROUTE_ID).drop("datahora"), "trip-points"
    )
    assigned_fixes = materialize(_assign_initial_points(points, spacing_m), "placed")
    path = materialize(_compute_point_medians(assigned_fixes), "path")
    for _ in range(passes):
        path = materialize(
            _compute_point_medians(
                _reassign_fixes(assigned_fixes, path, 2 * spacing_m)
            ),
            "path",
        )
    path = path.unionByName(_find_terminals(points).join(path, ROUTE_ID, "left_semi"))

    route_window = Window.partitionBy(ROUTE_ID).orderBy("point")
    step_m = F.coalesce(
        geo.distance_m(F.lag(geo.point()).over(route_window), geo.point()), F.lit(0.0)
    )
    shape_points = path.withColumns(
        {"point_no": F.row_number().over(route_window), "step_m": step_m}
    ).withColumns(
        {
            "along_m": F.sum("step_m").over(route_window),
            "spacing_m": F.avg(F.when(F.col("point_no") > 1, F.col("step_m"))).over(
                Window.partitionBy(ROUTE_ID)
            ),
        }
    )
    status = (
        F.when(F.col("point_no").isNull(), "no usable trip")
        .when(F.col("spacing_m") <= _COARSE_SPACING * spacing_m, "learned")
        .otherwise("coarse")
    )
    records = positions.filter(has_route())
    return (
        records.select(ROUTE_ID)
        .distinct()
        .join(shape_points, ROUTE_ID, "left")
        .join(mode_per_group(records, [ROUTE_ID], "linha"), ROUTE_ID, "left")
        .join(mode_per_group(records, [ROUTE_ID], "sentido"), ROUTE_ID, "left")
        .withColumn("status", status)
        .select(
            ROUTE_ID,
            "linha",
            "sentido",
            *_POINT_COLUMNS,
            "along_m",
            "n_fixes",
            "status",
            "spacing_m"
        )
    )


def as_catalogue(shapes: DataFrame) -> DataFrame:
    """Convert inferred shapes to the route catalogue schema, with one row per route."""
    sorted_points = F.sort_array(F.collect_list(F.struct(*_POINT_COLUMNS)))
    return (
        shapes.dropna(subset="point_no")
        .groupBy(ROUTE_ID, "linha", "sentido")
        .agg(
            F.transform(
                sorted_points, lambda point: point.dropFields("point_no")
            ).alias("shape")
        )
    )
