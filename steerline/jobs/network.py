"""Reports on lines, routes, stations and the map."""

from pyspark.sql import DataFrame, SparkSession

from steerline.analytics import catalogue, fleet, places, stations
from steerline.jobs.common import resolve_output_root, read_positions
from steerline.sources.archive import read_table
from steerline.storage.folders import materialize
from steerline.storage.tables import VersionedTable


def line_menu_refresh(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Reconcile the line menu with active lines and user choices, write the refreshed menu and return the report."""
    menu = read_table(spark, data_dir, "line_menu")
    choices = read_table(spark, data_dir, "line_choices")
    report = materialize(
        catalogue.check_menu(menu, read_positions(spark, data_dir), choices),
        "menu-report",
    )
    VersionedTable(spark, resolve_output_root(spark, out, "line-menu")).replace(
        catalogue.fresh_menu(report)
    )
    return report


def route_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each route's spelling variants to one canonical name."""
    return catalogue.route_names(read_positions(spark, data_dir))


def off_route_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records that lie far from their route's geometry."""
    return catalogue.off_route_records(
        read_positions(spark, data_dir), read_table(spark, data_dir, "routes")
    )


def approx_line_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of line codes with near-identical spatial coverage, such as night variants and misspelt codes."""
    return catalogue.overlapping_lines(
        read_positions(spark, data_dir)
    ).withColumnRenamed("overlap", "est_overlap")


def fleet_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate record counts, vehicle counts and mean speed by day, line and direction, with subtotals."""
    return fleet.compute_fleet_rollup(read_positions(spark, data_dir))


def peak_fleet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the busiest minute per line and day."""
    return fleet.peak_fleet(read_positions(spark, data_dir))


def line_speed_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distribution of running speeds per line, direction and hour of the day."""
    return fleet.compute_line_speed_stats(read_positions(spark, data_dir))


def approx_active_vehicles(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write a sketch per line and day, and estimate distinct vehicle and GPS fix counts from the sketches alone."""
    sketches = fleet.ActivitySketches(
        spark, resolve_output_root(spark, out, "activity-sketches")
    )
    sketches.write(read_positions(spark, data_dir))
    return sketches.estimates()


def speed_tiles(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write heat map tiles of traffic and speed, partitioned by zoom level."""
    tiles = VersionedTable(
        spark, resolve_output_root(spark, out, "speed-tiles"), ["zoom"], rebalance=False
    )
    tiles.replace(places.speed_tiles(read_positions(spark, data_dir)))
    return tiles.read()


def stop_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the locations where buses are observed to stop."""
    return places.find_stop_clusters(read_positions(spark, data_dir))


def nearest_buses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the three nearest vehicles for each station and quarter hour."""
    return stations.nearest_buses(
        read_positions(spark, data_dir), read_table(spark, data_dir, "stations")
    )


def bus_bunching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of bunched vehicles on the same line and direction."""
    return stations.find_bunched_pairs(read_positions(spark, data_dir))


def station_headways(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute bus headways and expected passenger wait times at stations."""
    return stations.station_headways(
        read_positions(spark, data_dir), read_table(spark, data_dir, "stations")
    )


def station_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shortest in-vehicle travel time between all pairs of stations."""
    return stations.compute_travel_times(
        read_positions(spark, data_dir), read_table(spark, data_dir, "stations")
    )
