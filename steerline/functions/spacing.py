"""Vectorised Arrow UDFs for steps that measure vehicle spacing on a line; also a template for custom UDFs.

Register one in a step with a directive such as ``-- @function tidy_line steerline.functions.spacing:stripped``.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructType

from steerline.functions.geo import EARTH_RADIUS_M

# Up to this many points, a vectorised pairwise comparison is faster than an iterative sweep.
_FEW_POINTS = 256

_SUMMARY_TYPE = pa.struct([("n", pa.int64()), ("median", pa.float64())])


@F.arrow_udf(StringType())
def stripped(text: pa.Array) -> pa.Array:
    """Trim leading and trailing spaces."""
    return pc.ascii_trim(text, " ")


@F.arrow_udf(StringType())
def stripped_upper(text: pa.Array) -> pa.Array:
    """Trim leading and trailing spaces and uppercase ASCII letters."""
    return pc.ascii_upper(pc.ascii_trim(text, " "))


@F.arrow_udf(StructType().add("n", LongType()).add("median", DoubleType()))
def count_and_median(values: pa.Array) -> pa.Scalar:
    """Aggregate the non-null values into their count and median."""
    (median,) = pc.quantile(values, interpolation="midpoint").to_pylist()
    return pa.scalar(
        {"n": len(values) - values.null_count, "median": median}, _SUMMARY_TYPE
    )


def _nearest_neighbour_chords(
    points: np.ndarray, lines: np.ndarray, vehicles: np.ndarray
) -> np.ndarray:
    """Return each point's unit-sphere chord distance to the nearest other vehicle on its line, or infinity if none.

    Large inputs are swept in both directions along their widest axis, pruning by each point's current minimum.
    """
    if len(points) <= _FEW_POINTS:
        src, dst = np.nonzero(
            (lines[:, None] == lines) & (vehicles[:, None] < vehicles)
        )
        chords = np.full(len(points), np.inf)
        distances = np.linalg.norm(points[src] - points[dst], axis=1)
        np.minimum.at(chords, src, distances)
        np.minimum.at(chords, dst, distances)
        return chords
    sweep_coords = points[:, np.ptp(points, axis=0).argmax()]
    order = np.lexsort([sweep_coords, lines])
    chords = np.full(len(points), np.inf)
    ranks = np.tile(np.arange(len(order)), 2)
    offsets = np.repeat([1, -1], len(order))
    while len(ranks):
        src = order[ranks]
        dst = order.take(ranks + offsets, mode="clip")
        in_bounds = (ranks + offsets >= 0) & (ranks + offsets < len(order))
        is_candidate = (
            in_bounds
            & (lines[src] == lines[dst])
            & (np.abs(sweep_coords[src] - sweep_coords[dst]) < chords[src])
        )
        src, dst = src[is_candidate], dst[is_candidate]
        distances = np.where(
            vehicles[src] != vehicles[dst],
            np.linalg.norm(points[src] - points[dst], axis=1),
            np.inf,
        )
        np.minimum.at(chords, src, distances)
        ranks = ranks[is_candidate]
        offsets = offsets[is_candidate] + np.sign(offsets[is_candidate])
    return chords


@F.arrow_udtf(
    returnType=StructType().add("snapshot_id", LongType()).add("gap_m", DoubleType())
)
class Gaps:
    """UDTF over one snapshot that returns each row's distance in metres to the nearest other vehicle on its line.

    Requires ``snapshot_id``, ``codigo``, ``linha`` and valid coordinates. Lines with a single vehicle emit no rows.
    """

    def __init__(self):
        self._batches = []

    def eval(self, rows: pa.RecordBatch) -> Iterator[pa.Table]:
        self._batches.append(rows)
        return iter(())

    def terminate(self) -> Iterator[pa.Table]:
        if not self._batches:
            return
        rows = (
            pa.concat_batches(self._batches)
            if len(self._batches) > 1
            else self._batches[0]
        )
        lat, lon = (
            np.radians(rows[name].to_numpy()) for name in ("latitude", "longitude")
        )
        points = np.column_stack(
            [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)]
        )
        lines, vehicles = (
            rows[name].dictionary_encode().indices.to_numpy()
            for name in ("linha", "codigo")
        )
        chords = _nearest_neighbour_chords(points, lines, vehicles)
        gaps = 2 * EARTH_RADIUS_M * np.arcsin(np.minimum(chords / 2, 1))
        if (has_neighbour := np.isfinite(chords)).any():
            columns = [
                rows["snapshot_id"].filter(pa.array(has_neighbour)),
                pa.array(gaps[has_neighbour]),
            ]
            yield pa.Table.from_arrays(columns, ["snapshot_id", "gap_m"])
