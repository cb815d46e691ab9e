"""Speed, direction and time-to-turnaround predictions for GPS fixes.

Each ``predict_*`` function trains on the fixes captured before ``train_before``, saves the model to ``path``
and returns predicted and actual values for the remaining fixes.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from steerline.analytics.fixes import (
    fix_hour,
    follows_within,
    get_valid_fixes,
    current_fix_struct,
    vehicle_timeline,
)
from steerline.analytics.tracks import same_trip, get_trip_fixes, with_adjacent_fixes
from steerline.functions import checks, geo
from steerline.functions.clock import MILLIS
from steerline.models.backoff import BackoffModel
from steerline.operators.ordered import Timeline, carry_forward, with_neighbours
from steerline.schema import INBOUND, OUTBOUND
from steerline.storage.folders import materialize

# Below this distance, movement between two fixes is treated as GPS noise and has no heading.
_MIN_MOVEMENT_M = 40
_HEADING_SECTORS = 8


def _line() -> Column:
    """Normalize the line code, since variants in case and surrounding whitespace refer to the same line."""
    return F.upper(F.trim("linha"))


def _hour_of_day() -> Column:
    return F.pmod(fix_hour(), F.lit(24))


def _fit_and_predict(
    model: BackoffModel, examples: DataFrame, label: Column, train_before: datetime
) -> DataFrame:
    examples = materialize(examples, "examples")
    model.fit(examples.filter(F.col("captured_at") < train_before), label)
    return model.predict(
        examples.filter(F.col("captured_at") >= train_before), "estimate"
    )


def predict_speeds(
    positions: DataFrame, train_before: datetime, path: str
) -> DataFrame:
    """Predict the typical moving speed for each fix's location and hour, as a baseline for measuring congestion."""
    moving_fixes = get_valid_fixes(
        positions,
        "captured_at",
        "velocidade",
        usable=checks.has_valid_speed() & (F.col("velocidade") > 0),
    )
    levels = [
        [geo.cell_id(16)],
        [geo.cell_id(64)],
        [geo.cell_id(256)],
        [geo.cell_id(256), _hour_of_day()],
        [geo.cell_id(512), _hour_of_day()],
    ]
    model = BackoffModel(positions.sparkSession, path, levels, smoothing=5, default=30)
    predictions = _fit_and_predict(
        model, moving_fixes, F.col("velocidade"), train_before
    )
    return predictions.select(
        "record_id",
        F.col("velocidade").alias("actual"),
        F.col("estimate").alias("predicted"),
    )


def predict_directions(
    positions: DataFrame, train_before: datetime, path: str
) -> DataFrame:
    """Predict each fix's direction from its line, its location and the vehicle's last known heading."""
    previous_fix = F.col("previous")
    fix = current_fix_struct("latitude", "longitude")
    has_moved = F.coalesce(
        follows_within(previous_fix, fix)
        & (geo.distance_m(previous_fix, fix) > _MIN_MOVEMENT_M),
        F.lit(False),
    )
    sector = F.floor(geo.heading_degrees(previous_fix, fix) * _HEADING_SECTORS / 360)
    fixes = get_valid_fixes(
        positions, "captured_at", "linha", "sentido", usable=checks.has_line()
    )
    fixes_with_heading = with_adjacent_fixes(fixes).select(
        *fixes.columns,
        has_moved.alias("moved"),
        F.when(has_moved, sector).alias("heading")
    )
    examples = carry_forward(
        materialize(fixes_with_heading, "steps"),
        vehicle_timeline(),
        heading=F.col("heading"),
    )

    levels = [
        [_line(), "heading"],
        [_line(), "heading", geo.cell_id(128)],
        [_line(), "heading", geo.cell_id(512)],
        [_line(), "heading", geo.cell_id(2048), "moved"],
    ]
    actual = F.when(checks.has_valid_direction(), F.col("sentido"))
    model = BackoffModel(positions.sparkSession, path, levels, smoothing=1, default=0.5)
    predictions = _fit_and_predict(
        model, examples, (actual == OUTBOUND).cast("int"), train_before
    )
    return predictions.select(
        "record_id",
        actual.alias("actual"),
        F.when(F.col("estimate") >= 0.5, OUTBOUND)
        .otherwise(INBOUND)
        .alias("predicted"),
    )


def with_time_to_turn(fixes: DataFrame) -> DataFrame:
    """Add ``actual_s``, the seconds until the next turnaround, dropping fixes whose trip was not tracked that far."""
    fix = current_fix_struct("linha", "sentido")
    next_fix = F.col("next")
    continues_on_line = (next_fix["linha"] == F.col("linha")) & follows_within(
        fix, next_fix
    )
    is_trip_end = ~F.coalesce(same_trip(fix, next_fix), F.lit(False))
    trip_end = F.when(
        is_trip_end,
        F.struct(F.when(continues_on_line, next_fix["datahora"]).alias("turn_at")),
    )
    fixes_with_trip_end = with_neighbours(
        fixes, vehicle_timeline(), "datahora", "linha", "sentido"
    ).select(
        *fixes.columns,
        trip_end.alias("ending"),
        (-F.col("datahora")).alias("_backward")
    )
    reverse_timeline = Timeline(["codigo"], ["_backward"], -fix_hour())
    return (
        carry_forward(
            materialize(fixes_with_trip_end, "endings"),
            reverse_timeline,
            ending=F.col("ending"),
        )
        .select(
            *fixes.columns,
            ((F.col("ending.turn_at") - F.col("datahora")) / MILLIS).alias("actual_s")
        )
        .filter(F.col("actual_s").isNotNull())
    )


def predict_arrivals(
    positions: DataFrame, train_before: datetime, path: str
) -> DataFrame:
    """The seconds until each fix's bus turns round, from its line, direction, place and hour."""
    line_direction = [_line(), "sentido"]
    levels = [
        line_direction,
        [*line_direction, geo.cell_id(64)],
        [*line_direction, geo.cell_id(256)],
        [*line_direction, geo.cell_id(1024)],
        [*line_direction, geo.cell_id(1024), _hour_of_day()],
    ]
    model = BackoffModel(positions.sparkSession, path, levels, smoothing=2, default=600)
    examples = with_time_to_turn(get_trip_fixes(positions, "captured_at"))
    predictions = _fit_and_predict(model, examples, F.col("actual_s"), train_before)
    return predictions.select(
        "record_id", "actual_s", F.col("estimate").alias("predicted_s")
    )
