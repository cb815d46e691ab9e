"""Passenger-facing service metrics: nearest buses, wait times, bunching and travel times."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from steerline.analytics.fixes import (
    MAX_GAP_S,
    fix_hour,
    follows_within,
    current_fix_struct,
    filter_timely_records,
    vehicle_timeline,
)
from steerline.functions import checks
from steerline.functions.clock import (
    MILLIS,
    MINUTE,
    QUARTER_HOUR,
    floor_div,
    period_start,
    utc_day,
)
from steerline.operators import spatial
from steerline.operators.graph import shortest_paths
from steerline.operators.ordered import Timeline, with_neighbours
from steerline.operators.picking import first_per_group
from steerline.operators.quantiles import exact_quantiles
from steerline.storage.folders import materialize

# Geofence radius within which a vehicle is considered to be at a station.
STATION_RADIUS_M = 150

_MAX_HOP_S = 600


def filter_valid_stations(stations: DataFrame) -> DataFrame:
    """Return the stations with valid coordinates."""
    return stations.filter(checks.has_valid_position()).select(
        "station_id", "latitude", "longitude"
    )


def join_nearby_stations(
    positions: DataFrame, stations: DataFrame, *columns: str
) -> DataFrame:
    """Left-join timely records with valid coordinates to every nearby station; ``station_id`` is null if none match."""
    records = filter_timely_records(
        positions, checks.has_valid_position(), "latitude", "longitude", *columns
    )
    joined = spatial.join_within(
        records,
        filter_valid_stations(stations),
        STATION_RADIUS_M,
        "station",
        how="left",
    )
    return joined.select(
        "codigo", "datahora", "record_id", *columns, "station.station_id", "distance_m"
    )


def deduplicate_station_fixes(station_matches: DataFrame) -> DataFrame:
    """Deduplicate fixes, selecting the first record and its nearest station in a single ranking."""
    return first_per_group(
        station_matches, ["codigo", "datahora"], "record_id", "distance_m", "station_id"
    )


def nearest_buses(positions: DataFrame, stations: DataFrame, k: int = 3) -> DataFrame:
    """Find the ``k`` nearest vehicles per station and 15-minute interval, using each vehicle's latest record in it."""
    records = positions.filter(
        checks.has_vehicle() & checks.has_valid_position()
    ).select(
        period_start("captured_at", QUARTER_HOUR).alias("quarter_start"),
        *("captured_at", "record_id", "codigo", "linha", "latitude", "longitude"),
    )
    latest_records = first_per_group(
        records, ["quarter_start", "codigo"], F.desc("captured_at"), F.desc("record_id")
    )
    vehicles = materialize(latest_records.drop("captured_at"), "vehicles")
    nearest = spatial.nearest_points(
        filter_valid_stations(stations),
        vehicles,
        "station_id",
        "quarter_start",
        "record_id",
        k,
    )
    return nearest.select(
        "station_id",
        "quarter_start",
        "place",
        "record_id",
        "codigo",
        "linha",
        "distance_m",
    )


def find_bunched_pairs(positions: DataFrame, max_distance_m: float = 200) -> DataFrame:
    """Find vehicle pairs within ``max_distance_m`` of each other that share a snapshot, line and direction."""
    is_valid = (
        checks.has_vehicle()
        & checks.has_line()
        & checks.has_valid_direction()
        & checks.has_valid_position()
    )
    keys = ["snapshot_id", "linha", "sentido"]
    records = positions.filter(is_valid & checks.is_timely(10 * MINUTE)).select(
        *keys, "codigo", "record_id", "latitude", "longitude"
    )
    vehicles = materialize(
        first_per_group(records, ["snapshot_id", "codigo"], "record_id").drop(
            "record_id"
        ),
        "vehicles",
    )
    return spatial.pairs_within(
        vehicles, max_distance_m, "codigo", keys, radii_per_cube=12
    ).select(
        "snapshot_id",
        F.col("codigo").alias("codigo_a"),
        F.col("other.codigo").alias("codigo_b"),
        "linha",
        "sentido",
        "distance_m",
    )


def detect_station_arrivals(positions: DataFrame, stations: DataFrame) -> DataFrame:
    """Detect when a vehicle enters a station's radius after an absence, per line and direction.

    Fix times are pre-aggregated to the first and last in each five-minute bucket. No gap within a bucket
    is long enough to start a new arrival, and the time range bounds the number of buckets per window partition.
    """
    keys = ["station_id", "linha", "sentido", "codigo"]
    is_valid = (
        checks.has_vehicle()
        & checks.has_line()
        & checks.has_valid_direction()
        & checks.has_valid_position()
    )
    records = positions.filter(is_valid & checks.is_timely())
    buckets = (
        spatial.join_within(
            records, filter_valid_stations(stations), STATION_RADIUS_M, "station"
        )
        .withColumn("station_id", F.col("station.station_id"))
        .groupBy(*keys, floor_div("datahora", MAX_GAP_S * MILLIS).alias("slot"))
        .agg(F.min("datahora").alias("datahora"), F.max("datahora").alias("until"))
    )
    gap_ms = F.col("datahora") - F.lag("until").over(
        Window.partitionBy(*keys).orderBy("slot")
    )
    return (
        buckets.withColumn("arrives", gap_ms.isNull() | (gap_ms > MAX_GAP_S * MILLIS))
        .filter("arrives")
        .select(*keys, "datahora")
    )


def station_headways(positions: DataFrame, stations: DataFrame) -> DataFrame:
    """Per station, line, direction and day: the time between buses, and the wait of a rider who just turns up."""
    keys = ["station_id", "linha", "sentido", "day"]
    arrival_counts = (
        detect_station_arrivals(positions, stations)
        .withColumn("day", utc_day(F.timestamp_millis("datahora")))
        .groupBy(*keys, "datahora")
        .count()
    )
    headway = F.coalesce(
        (F.col("datahora") - F.col("previous.datahora")) / MILLIS, F.lit(0.0)
    )
    return (
        with_neighbours(
            arrival_counts, Timeline(keys, ["datahora"], fix_hour()), "datahora"
        )
        .groupBy(*keys)
        .agg(
            F.sum("count").alias("n_arrivals"),
            F.try_divide(F.sum(headway), F.sum("count") - 1).alias("mean_headway_s"),
            F.max(headway).alias("max_headway_s"),
            F.try_divide(F.sum(headway * headway), 2 * F.sum(headway)).alias(
                "expected_wait_s"
            ),
        )
        .filter(F.col("n_arrivals") >= 2)
    )


def build_station_edges(positions: DataFrame, stations: DataFrame) -> DataFrame:
    """Build directed edges for station pairs traversed at least twice, with the lower median travel time as ``cost``."""
    station_fixes = deduplicate_station_fixes(
        join_nearby_stations(positions, stations)
    ).filter(F.col("station_id").isNotNull())
    hops = (
        with_neighbours(
            station_fixes.select("codigo", "datahora", "station_id"),
            vehicle_timeline(),
            "datahora",
            "station_id",
        )
        .filter(
            (F.col("station_id") != F.col("next.station_id"))
            & follows_within(current_fix_struct(), F.col("next"), _MAX_HOP_S)
        )
        .groupBy(
            F.col("station_id").alias("source"),
            F.col("next.station_id").alias("target"),
            (F.col("next.datahora") - F.col("datahora")).alias("millis"),
        )
        .count()
    )
    medians = exact_quantiles(
        hops,
        ["source", "target"],
        "millis",
        floor_div("millis", 60_000),
        {"cost": 0.5},
        interpolate=False,
    )
    return medians.filter(F.col("n") >= 2).drop("n")


def compute_travel_times(positions: DataFrame, stations: DataFrame) -> DataFrame:
    """Compute all-pairs shortest travel times over the station graph, with no transfer penalty."""
    return shortest_paths(build_station_edges(positions, stations)).select(
        F.col("source").alias("from_station"),
        F.col("target").alias("to_station"),
        F.col("cost").alias("travel_ms"),
        "n_links",
    )
