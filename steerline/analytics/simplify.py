"""Douglas-Peucker simplification of each vehicle's daily track.

The algorithm splits a span at its farthest fix and processes both halves independently. Spans too large
for one task are split by Spark, one level per pass; the rest are simplified with NumPy inside tasks.
"""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from steerline.analytics.fixes import fix_hour, get_valid_fixes
from steerline.functions.clock import utc_day
from steerline.operators.ordered import Timeline, running_totals
from steerline.operators.python_tasks import map_sorted_groups
from steerline.storage.folders import materialize

_SPAN_KEYS = ["codigo", "day", "span"]


def _segment_distances(x, y, x0, y0, x1, y1) -> np.ndarray:
    """Compute the distance from each point to its segment."""
    dx, dy = x1 - x0, y1 - y0
    length_sq = dx * dx + dy * dy
    fraction = np.clip(
        ((x - x0) * dx + (y - y0) * dy) / np.where(length_sq > 0, length_sq, 1.0),
        0.0,
        1.0,
    )
    offset_x = x - (x0 + fraction * dx)
    offset_y = y - (y0 + fraction * dy)
    return np.sqrt(offset_x * offset_x + offset_y * offset_y)


def _douglas_peucker_mask(
    x: np.ndarray, y: np.ndarray, is_endpoint: np.ndarray, tolerance: float
) -> np.ndarray:
    """Return a boolean mask of points to keep, given the span endpoints. Each pass splits all unfinished spans."""
    keep_mask = is_endpoint.copy()
    pending = np.flatnonzero(~keep_mask)
    while pending.size:
        anchors = np.flatnonzero(keep_mask)
        anchor_idx = np.searchsorted(anchors, pending)
        left = anchors[anchor_idx - 1]
        right = anchors[anchor_idx]
        distances = _segment_distances(
            x[pending], y[pending], x[left], y[left], x[right], y[right]
        )
        is_span_start = np.diff(anchor_idx, prepend=-1) != 0
        span_starts = np.flatnonzero(is_span_start)
        span_ids = np.cumsum(is_span_start) - 1
        max_distances = np.maximum.reduceat(distances, span_starts)[span_ids]
        needs_split = max_distances > tolerance
        candidates = np.flatnonzero(needs_split & (distances == max_distances))
        split_idx = candidates[np.diff(span_ids[candidates], prepend=-1) != 0]
        keep_mask[pending[split_idx]] = True
        needs_split[split_idx] = False
        pending = pending[needs_split]
    return keep_mask


def _simplify_spans(
    spans: pd.DataFrame, begins: np.ndarray, tolerance: float
) -> pd.DataFrame:
    is_endpoint = begins | np.append(begins[1:], True)
    return spans[
        _douglas_peucker_mask(
            spans["longitude"].to_numpy(),
            spans["latitude"].to_numpy(),
            is_endpoint,
            tolerance,
        )
    ]


def _segment_distance_column(start: Column, end: Column) -> Column:
    """Compute :func:`_segment_distances` as a Spark expression, with the same operations in the same order."""
    x = F.col("longitude")
    y = F.col("latitude")
    x0 = start["longitude"]
    y0 = start["latitude"]
    dx = end["longitude"] - x0
    dy = end["latitude"] - y0
    fraction = F.coalesce(
        F.try_divide((x - x0) * dx + (y - y0) * dy, dx * dx + dy * dy), F.lit(0.0)
    )
    fraction = F.least(F.greatest(fraction, F.lit(0.0)), F.lit(1.0))
    offset_x = x - (x0 + fraction * dx)
    offset_y = y - (y0 + fraction * dy)
    return F.sqrt(offset_x * offset_x + offset_y * offset_y)


def _split_spans_once(points: DataFrame, tolerance: float) -> DataFrame:
    """Split each span at its farthest fix, shared by both halves. Spans within tolerance keep only their endpoints."""
    fix = F.struct("datahora", "latitude", "longitude")
    time = F.col("datahora")
    endpoints = points.groupBy(*_SPAN_KEYS).agg(
        F.min(fix).alias("start"), F.max(fix).alias("end")
    )
    with_endpoints = points.join(endpoints, _SPAN_KEYS)
    is_endpoint = (time == F.col("start.datahora")) | (time == F.col("end.datahora"))
    distance = _segment_distance_column(F.col("start"), F.col("end"))
    split_points = (
        with_endpoints.where(~is_endpoint & (distance > tolerance))
        .groupBy(*_SPAN_KEYS)
        .agg(F.min_by(time, F.struct(-distance, time)).alias("cut"))
    )
    span, split_time = F.col("span"), F.col("cut")
    child_spans = (
        F.when(time == split_time, F.array(span, split_time))
        .when(time > split_time, F.array(split_time))
        .otherwise(F.array(span))
    )
    return (
        with_endpoints.join(split_points, _SPAN_KEYS, "left")
        .where(split_time.isNotNull() | is_endpoint)
        .withColumn("span", F.explode(child_spans))
        .select(*points.columns)
    )


def simplify_tracks(
    positions: DataFrame, tolerance: float = 0.0005, max_span_fixes: int = 500_000
) -> DataFrame:
    """Simplify each vehicle's daily track to within ``tolerance`` degrees, numbering retained fixes in ``point_no``."""
    points = get_valid_fixes(positions).withColumns(
        {
            "day": utc_day(F.timestamp_millis("datahora")),
            "span": F.lit(-(2**63)).cast("bigint"),
        }
    )
    points = materialize(points, "tracks")
    small_span_dfs = []
    while True:
        oversized_spans = (
            points.groupBy(*_SPAN_KEYS)
            .count()
            .where(F.col("count") > max(max_span_fixes, 2))
        )
        if oversized_spans.isEmpty():
            break
        small_span_dfs.append(points.join(oversized_spans, _SPAN_KEYS, "left_anti"))
        points = materialize(
            _split_spans_once(
                points.join(oversized_spans, _SPAN_KEYS, "left_semi"), tolerance
            ),
            "tracks",
        )
    for spans in small_span_dfs:
        points = points.unionByName(spans)

    simplified = map_sorted_groups(
        points, _SPAN_KEYS, ["datahora"], _simplify_spans, points.schema, tolerance
    ).drop("span")
    simplified = materialize(
        simplified.distinct() if small_span_dfs else simplified, "kept"
    )
    numbered = running_totals(
        simplified,
        Timeline(["codigo", "day"], ["datahora"], fix_hour()),
        point_no=F.lit(1),
    )
    return numbered.select(
        "record_id",
        "codigo",
        "day",
        F.col("point_no").cast("int"),
        "latitude",
        "longitude",
    )
