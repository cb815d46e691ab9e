"""Grid-based spatial analytics: web map tile heat maps and clusters of observed bus stops."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from steerline.analytics.fleet import mean_speed, speed_aggregates
from steerline.functions import checks, geo
from steerline.operators.graph import connected_components
from steerline.storage.folders import materialize

ZOOMS = (10, 13, 16, 18)

_STOP_CELLS_PER_DEGREE = 4096

# Four of the eight adjacent cells; the other four are covered by symmetry.
_NEIGHBOUR_OFFSETS = ((0, 1), (1, -1), (1, 0), (1, 1))


def speed_tiles(positions: DataFrame, zooms: Sequence[int] = ZOOMS) -> DataFrame:
    """Compute record, vehicle and line counts and mean speed per web map tile at each zoom level.

    Records are pre-aggregated at the highest zoom; tile coordinates at lower zooms are derived by bit shifting.
    """
    max_zoom = max(zooms)
    in_bounds = (
        checks.has_valid_position()
        & F.col("latitude").between(-85, 85)
        & (F.col("longitude") < 180)
    )
    max_zoom_tiles = (
        positions.filter(in_bounds)
        .withColumns(geo.map_tile(max_zoom))
        .groupBy("tile_x", "tile_y", "codigo", "linha")
        .agg(*speed_aggregates())
    )
    coords_at_zoom = {
        axis: F.call_function("shiftright", F.col(axis), max_zoom - F.col("zoom"))
        for axis in ("tile_x", "tile_y")
    }
    return (
        max_zoom_tiles.withColumn("zoom", F.explode(F.lit(list(zooms))))
        .withColumns(coords_at_zoom)
        .groupBy("zoom", "tile_x", "tile_y")
        .agg(
            F.sum("n_records").alias("n_records"),
            F.count_distinct("codigo").alias("n_vehicles"),
            F.count_distinct("linha").alias("n_lines"),
            mean_speed(),
        )
    )


def find_stop_clusters(positions: DataFrame) -> DataFrame:
    """Find grid cells (about 25 m wide) where at least two vehicles stopped, and cluster adjacent cells.

    Each cluster is identified by the cell with the smallest id.
    """
    stationary_records = positions.filter(
        checks.has_vehicle() & checks.has_valid_position() & (F.col("velocidade") == 0)
    )
    visits = materialize(
        stationary_records.groupBy(
            geo.cell_id(_STOP_CELLS_PER_DEGREE).alias("cell"), "codigo"
        ).count(),
        "visits",
    )
    dense_cells = visits.groupBy("cell").agg(
        F.sum("count").alias("n_records"), F.count("*").alias("n_vehicles")
    )
    dense_cells = dense_cells.filter(F.col("n_vehicles") >= 2).select(
        "cell", "n_records"
    )

    cell_y, cell_x = geo.unpack_cell(F.col("cell"))
    neighbours = F.array(
        *(geo.pack_cell(cell_y + dy, cell_x + dx) for dy, dx in _NEIGHBOUR_OFFSETS)
    )
    edges = dense_cells.select(
        F.col("cell").alias("a"), F.explode(neighbours).alias("b")
    ).join(dense_cells.select(F.col("cell").alias("b")), "b", "left_semi")
    components = connected_components(edges).withColumnRenamed("node", "cell")
    cells = dense_cells.join(components, "cell", "left").withColumn(
        "component", F.coalesce("component", "cell")
    )

    cell_counts = cells.groupBy("component").agg(F.count("*").alias("cluster_cells"))
    vehicle_counts = (
        visits.join(cells, "cell")
        .groupBy("component")
        .agg(F.count_distinct("codigo").alias("cluster_vehicles"))
    )
    cluster_y, cluster_x = geo.unpack_cell(F.col("component"))
    return cells.join(
        cell_counts.join(vehicle_counts, "component"), "component"
    ).select(
        cell_y.alias("cell_y"),
        cell_x.alias("cell_x"),
        "n_records",
        cluster_y.alias("cluster_y"),
        cluster_x.alias("cluster_x"),
        "cluster_cells",
        "cluster_vehicles",
    )
