"""Anomaly detection for trips that deviate from their line's typical path and timing."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from steerline.analytics.tracks import (
    is_complete,
    assign_trip_numbers,
    get_trip_fixes,
    drop_jumps,
)
from steerline.functions import geo
from steerline.functions.clock import MILLIS
from steerline.operators.ordered import Timeline, running_totals, split_skewed_blocks
from steerline.storage.folders import materialize

_LINE_DIRECTION_KEYS = ["linha", "sentido"]
_TRIP_KEYS = ["codigo", "trip_no"]
_CELLS_PER_DEGREE = 1024

# A cell is off-path if neither it nor any adjacent cell was visited by this fraction of a line and direction's trips.
_RARE_SUPPORT = 0.03

# A trip with 10% of its fixes off-path scores the same as one with a duration z-score of 3.
_PATH_WEIGHT = 30

# The interquartile range of a normal distribution, in standard deviations.
_IQR_PER_STDDEV = 1.349


def _count_off_path_fixes(points: DataFrame, baseline: DataFrame) -> DataFrame:
    """Count each trip's fixes in cells rarely visited on its line and direction. Support excludes the trip itself."""
    visits = points.groupBy(
        *_LINE_DIRECTION_KEYS, *_TRIP_KEYS, geo.cell_id(_CELLS_PER_DEGREE).alias("cell")
    ).agg(F.count("*").alias("n"))
    cell_y, cell_x = geo.unpack_cell(F.col("cell"))
    neighbourhood = F.array(
        *(
            geo.pack_cell(cell_y + dy, cell_x + dx)
            for dy in (-1, 0, 1)
            for dx in (-1, 0, 1)
        )
    )
    rare_cells = (
        visits.groupBy(*_LINE_DIRECTION_KEYS, "cell")
        .count()
        .withColumn("cell", F.explode(neighbourhood))
        .groupBy(*_LINE_DIRECTION_KEYS, "cell")
        .agg((F.max("count") - 1).alias("other_trips"))
        .join(baseline.select(*_LINE_DIRECTION_KEYS, "n_trips"), _LINE_DIRECTION_KEYS)
        .filter(F.col("other_trips") < _RARE_SUPPORT * F.col("n_trips"))
    )
    return (
        visits.join(rare_cells, [*_LINE_DIRECTION_KEYS, "cell"], "left_semi")
        .groupBy(*_TRIP_KEYS)
        .agg(F.sum("n").alias("off_path"))
    )


def _quartiles(metric: str) -> Column:
    """Return an aggregate expression for the approximate quartiles of ``metric`` over complete trips."""
    complete_trip_metric = F.when(F.col("is_complete"), F.col(metric))
    return F.percentile_approx(complete_trip_metric, [0.25, 0.5, 0.75]).alias(
        f"usual_{metric}"
    )


def _robust_z_score(metric: str) -> Column:
    """Return a trip's z-score within its line and direction, using the median and IQR for robustness to outliers."""
    q1, median, q3 = (F.col(f"usual_{metric}")[i] for i in range(3))
    scale = F.greatest((q3 - q1) / _IQR_PER_STDDEV, median * 0.05)
    return F.when(F.col("is_complete"), F.try_divide(F.col(metric) - median, scale))


def score_trip_anomalies(
    positions: DataFrame, min_fixes: int = 5, min_trips: int = 5
) -> DataFrame:
    """Score each trip against others on the same line and direction; ``line_rank`` 1 is a line's most anomalous.

    ``off_path_share`` is the fraction of a trip's fixes in cells that other trips rarely visit. ``duration_z``
    and ``distance_z`` are robust z-scores, computed only for trips tracked from one turnaround to the next.
    ``reason`` names the largest of the three score components. Trips with ``too few fixes``, or whose line and
    direction have ``too few trips`` for a baseline, get that reason and a null score, and rank last.
    """
    points = materialize(
        assign_trip_numbers(
            drop_jumps(get_trip_fixes(positions)), *_LINE_DIRECTION_KEYS
        ),
        "trip-points",
    )
    trips = (
        points.groupBy(*_LINE_DIRECTION_KEYS, *_TRIP_KEYS)
        .agg(
            F.min("datahora").alias("first"),
            F.max("datahora").alias("last"),
            F.count("*").alias("n_fixes"),
            (F.max("odometer_m") - F.min("odometer_m")).alias("distance_m"),
            is_complete(),
        )
        .withColumn("duration_s", (F.col("last") - F.col("first")) / MILLIS)
    )
    trips = materialize(trips, "trips")
    has_min_fixes = F.col("n_fixes") >= min_fixes
    baseline = trips.filter(has_min_fixes).groupBy(*_LINE_DIRECTION_KEYS)
    baseline = baseline.agg(
        F.count("*").alias("n_trips"),
        _quartiles("duration_s"),
        _quartiles("distance_m"),
    )
    skip_reason = F.when(~has_min_fixes, "too few fixes").when(
        F.col("n_trips") < min_trips, "too few trips"
    )
    is_scorable = skip_reason.isNull()
    trip_metrics = (
        trips.join(baseline, _LINE_DIRECTION_KEYS, "left")
        .join(_count_off_path_fixes(points, baseline), _TRIP_KEYS, "left")
        .withColumns(
            {
                "off_path_share": F.when(
                    is_scorable, F.coalesce("off_path", F.lit(0)) / F.col("n_fixes")
                ),
                "duration_z": F.when(is_scorable, _robust_z_score("duration_s")),
                "distance_z": F.when(is_scorable, _robust_z_score("distance_m")),
            }
        )
    )
    components = {
        "path": F.col("off_path_share") * _PATH_WEIGHT,
        "duration": F.coalesce(F.abs("duration_z"), F.lit(0.0)),
        "distance": F.coalesce(F.abs("distance_z"), F.lit(0.0)),
    }
    top_component = F.greatest(
        *(
            F.struct(value.alias("size"), F.lit(name).alias("name"))
            for name, value in components.items()
        )
    )
    scored = trip_metrics.select(
        "codigo",
        F.timestamp_millis("first").alias("started_at"),
        F.timestamp_millis("last").alias("ended_at"),
        *(
            *_LINE_DIRECTION_KEYS,
            "n_fixes",
            "is_complete",
            "duration_s",
            "distance_m",
            "off_path_share",
            "duration_z",
            "distance_z",
        ),
        F.sqrt(sum(value * value for value in components.values())).alias("score"),
        skip_reason.when(top_component["size"] > 0, top_component["name"]).alias(
            "reason"
        ),
    )
    scored = materialize(
        scored.withColumn("_order", F.coalesce(-F.col("score"), F.lit(1.0))),
        "scored-trips",
    )
    by_score_desc = Timeline(
        ["linha"], ["_order", "codigo", "started_at"], F.floor(F.col("_order") * 100)
    )
    return running_totals(
        *split_skewed_blocks(scored, by_score_desc), line_rank=F.lit(1)
    ).drop("_order")
