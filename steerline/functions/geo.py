"""Geospatial column expressions: distances, grids and map tiles.

A point is a struct column with ``latitude`` and ``longitude`` in degrees; other fields are ignored.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000
METRES_PER_DEGREE = 111_195

# Three 21-bit cube indices are packed into one bigint, giving a minimum cube size of about 7 m.
_CUBE_BITS = 21
_CUBE_ORIGIN_M = EARTH_RADIUS_M + 1.0


def point() -> Column:
    """Return the row's coordinates as a point struct."""
    return F.struct("latitude", "longitude")


def is_valid_point(location: Column) -> Column:
    """Check whether a point is in range and is not (0, 0), which devices send when they have no GPS fix."""
    latitude = location["latitude"]
    longitude = location["longitude"]
    return (
        latitude.between(-90, 90)
        & longitude.between(-180, 180)
        & ((latitude != 0) | (longitude != 0))
    )


def distance_m(a: Column, b: Column) -> Column:
    """Return the great-circle (haversine) distance between two points in metres."""
    sin_half_dlat = F.sin(F.radians(b["latitude"] - a["latitude"]) / 2)
    sin_half_dlon = F.sin(F.radians(b["longitude"] - a["longitude"]) / 2)
    cos_lat_product = F.cos(F.radians(a["latitude"])) * F.cos(F.radians(b["latitude"]))
    half_chord = F.sqrt(
        F.pow(sin_half_dlat, 2) + cos_lat_product * F.pow(sin_half_dlon, 2)
    )
    return (
        2 * EARTH_RADIUS_M * F.asin(F.when(half_chord > 1, 1.0).otherwise(half_chord))
    )


def heading_degrees(a: Column, b: Column) -> Column:
    """Return the compass heading from ``a`` to a nearby point ``b``, in the range [0, 360)."""
    dx = (b["longitude"] - a["longitude"]) * F.cos(F.radians(a["latitude"]))
    return F.pmod(F.degrees(F.atan2(dx, b["latitude"] - a["latitude"])), F.lit(360.0))


def project_on_segment(
    location: Column, start: Column, end: Column
) -> tuple[Column, Column]:
    """Project a point onto a segment, returning the fraction along it and the distance to it in metres.

    Uses a planar approximation with longitudes scaled by the cosine of the point's latitude.
    """
    scale = F.cos(F.radians(location["latitude"]))
    x = (location["longitude"] - start["longitude"]) * scale
    y = location["latitude"] - start["latitude"]
    dx = (end["longitude"] - start["longitude"]) * scale
    dy = end["latitude"] - start["latitude"]
    fraction = F.coalesce(F.try_divide(x * dx + y * dy, dx * dx + dy * dy), F.lit(0.0))
    fraction = F.least(F.greatest(fraction, F.lit(0.0)), F.lit(1.0))
    return fraction, F.hypot(x - fraction * dx, y - fraction * dy) * METRES_PER_DEGREE


def interpolate_point(start: Column, end: Column, fraction: Column) -> Column:
    """Linearly interpolate between two nearby points at the given fraction."""
    return F.struct(
        *(
            (start[axis] + (end[axis] - start[axis]) * fraction).alias(axis)
            for axis in ("latitude", "longitude")
        )
    )


def grid_cell(cells_per_degree: int) -> dict[str, Column]:
    """Return the ``cell_y`` and ``cell_x`` grid indices of the row's coordinates at the given resolution."""
    return {
        "cell_y": F.floor(F.col("latitude") * cells_per_degree).cast("int"),
        "cell_x": F.floor(F.col("longitude") * cells_per_degree).cast("int"),
    }


def cell_id(cells_per_degree: int) -> Column:
    """Return the packed ID of the row's grid cell."""
    cell = grid_cell(cells_per_degree)
    return pack_cell(cell["cell_y"], cell["cell_x"])


def pack_cell(cell_y: Column, cell_x: Column) -> Column:
    """Pack two cell indices into a bigint that sorts by ``cell_y``, then ``cell_x``."""
    return cell_y.cast("bigint") * 2**32 + (cell_x.cast("bigint") + 2**31)


def unpack_cell(cell: Column) -> tuple[Column, Column]:
    """Unpack an ID from :func:`pack_cell` into ``(cell_y, cell_x)``."""
    return F.shiftright(cell, 32).cast("int"), (
        cell.bitwiseAND(2**32 - 1) - 2**31
    ).cast("int")


def map_tile(zoom: int) -> dict[str, Column]:
    """Return the Web Mercator ``tile_x`` and ``tile_y`` of the row's coordinates."""
    mercator = F.asinh(F.tan(F.radians("latitude")))
    return {
        "tile_x": F.floor((F.col("longitude") + 180) / 360 * 2**zoom).cast("int"),
        "tile_y": F.floor((1 - mercator / math.pi) / 2 * 2**zoom).cast("int"),
    }


def to_cartesian(location: Column) -> Column:
    """Convert a point to Cartesian ``x``, ``y`` and ``z`` in metres, offset to be positive.

    A 3D grid gives a spatial index with no discontinuities at the poles or the antimeridian. The
    Euclidean distance between two points never exceeds their great-circle distance.
    """
    latitude = F.radians(location["latitude"])
    longitude = F.radians(location["longitude"])
    xy_radius = EARTH_RADIUS_M * F.cos(latitude)
    return F.struct(
        (xy_radius * F.cos(longitude) + _CUBE_ORIGIN_M).alias("x"),
        (xy_radius * F.sin(longitude) + _CUBE_ORIGIN_M).alias("y"),
        (EARTH_RADIUS_M * F.sin(latitude) + _CUBE_ORIGIN_M).alias("z"),
    )


def _pack_cube(x: Column, y: Column, z: Column) -> Column:
    return F.shiftleft(x, 2 * _CUBE_BITS) + F.shiftleft(y, _CUBE_BITS) + z


def cube_id(xyz: Column, side_m: Column | float) -> Column:
    """Return the ID of the grid cube of size ``side_m`` containing a point from :func:`to_cartesian`."""
    return _pack_cube(*(F.floor(xyz[axis] / side_m) for axis in "xyz"))


def neighbouring_cube_ids(
    xyz: Column, radius_m: Column | float, side_m: Column | float
) -> Column:
    """Return candidate cube IDs for a radius search around ``xyz``; at most 8 if ``side_m >= 2 * radius_m``."""
    padded_radius = radius_m + 0.01
    xs, ys, zs = (
        F.sequence(
            F.floor((xyz[axis] - padded_radius) / side_m),
            F.floor((xyz[axis] + padded_radius) / side_m),
        )
        for axis in "xyz"
    )

    def get_cube_ids_at_x(x: Column) -> Column:
        return F.flatten(
            F.transform(ys, lambda y: F.transform(zs, lambda z: _pack_cube(x, y, z)))
        )

    return F.flatten(F.transform(xs, get_cube_ids_at_x))
