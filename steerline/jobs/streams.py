"""Jobs that backfill the streaming analytics by replaying the archive.

A replayed batch spans several days, so these jobs partition their tables by day rather than by hour.
"""

from pyspark.sql import DataFrame, SparkSession

from steerline.functions.clock import DAY
from steerline.jobs.common import read_position_batches, resolve_output_root
from steerline.sources.archive import read_table
from steerline.sources.inbox import Inbox, split_by_arrival
from steerline.streaming.alarms import FeedAlarms
from steerline.streaming.busy_cells import HeavyHitterCells
from steerline.streaming.records import FixDeduplicator, RouteLookup
from steerline.streaming.runs import (
    LineHistory,
    SpeedingEpisodes,
    StationVisits,
    VehicleSessions,
)
from steerline.streaming.steering import ChoiceMatches, union_choices_and_positions
from steerline.streaming.windows import LineWindows, SlidingSpeed


def stream_distinct_fixes(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Deduplicate GPS fixes that the feed repeats."""
    job = FixDeduplicator(
        spark, resolve_output_root(spark, out, "distinct-fixes"), period_s=DAY
    )
    return job.play_back(read_position_batches(spark, data_dir))


def stream_line_windows(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Count records and vehicles per line in five-minute windows of GPS fix time."""
    job = LineWindows(
        spark, resolve_output_root(spark, out, "line-windows"), period_s=DAY
    )
    return job.play_back(read_position_batches(spark, data_dir))


def stream_sliding_speed(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Aggregate speed per line and direction over 15-minute windows that slide every five minutes."""
    job = SlidingSpeed(
        spark, resolve_output_root(spark, out, "sliding-speed"), period_s=DAY
    )
    return job.play_back(read_position_batches(spark, data_dir))


def stream_vehicle_sessions(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Sessionize each vehicle's activity in the feed and identify vehicles that have stopped reporting."""
    job = VehicleSessions(
        spark, resolve_output_root(spark, out, "vehicle-sessions"), period_s=DAY
    )
    return job.play_back(read_position_batches(spark, data_dir))


def stream_station_visits(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Detect vehicle visits to stations."""
    stations = read_table(spark, data_dir, "stations")
    job = StationVisits(
        spark, resolve_output_root(spark, out, "station-visits"), stations, period_s=DAY
    )
    return job.play_back(read_position_batches(spark, data_dir))


def stream_speeding_episodes(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Emit one alert per continuous period above the speed limit."""
    job = SpeedingEpisodes(
        spark, resolve_output_root(spark, out, "speeding-episodes"), period_s=DAY
    )
    return job.play_back(read_position_batches(spark, data_dir))


def vehicle_line_history(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Build each vehicle's history of line assignments, with start and end times."""
    job = LineHistory(
        spark, resolve_output_root(spark, out, "line-history"), period_s=DAY
    )
    return job.play_back(read_position_batches(spark, data_dir))


def stream_route_lookup(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Look up each record in the route catalogue and the line menu."""
    routes = read_table(spark, data_dir, "routes")
    menu = read_table(spark, data_dir, "line_menu")
    job = RouteLookup(
        spark, resolve_output_root(spark, out, "route-lookup"), routes, menu
    )
    return job.play_back(read_position_batches(spark, data_dir))


def stream_feed_alarms(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Emit one alarm each time a feed goes five whole minutes without a valid snapshot."""
    job = FeedAlarms(spark, resolve_output_root(spark, out, "feed-alarms"))
    return job.play_back(
        split_by_arrival(read_table(spark, data_dir, "snapshot_log"), "arrived_at")
    )


def approx_busy_cells(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Find heavy-hitter map cells (at least 0.2% of all records) using a fixed-size sketch."""
    return HeavyHitterCells(
        spark, resolve_output_root(spark, out, "busy-cells")
    ).play_back(read_position_batches(spark, data_dir))


def stream_choice_matches(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Join each line choice to that line's records from one minute before to one minute after it."""
    root = resolve_output_root(spark, out, "choice-matches")
    job = ChoiceMatches(spark, root, period_s=DAY)
    columns = (
        "record_id",
        "feed_id",
        "linha",
        "captured_at",
        "codigo",
        "latitude",
        "longitude",
    )
    batches_by_source = {
        "choices": split_by_arrival(
            read_table(spark, data_dir, "line_choices"), "choice_id"
        ),
        "records": [
            batch.select(*columns) for batch in read_position_batches(spark, data_dir)
        ],
    }
    inboxes = [
        Inbox(spark, f"{root}/{source}-inbox", source_batches[0].schema)
        for source, source_batches in batches_by_source.items()
    ]
    for batches in zip(*batches_by_source.values()):
        for inbox, batch in zip(inboxes, batches):
            inbox.deliver(batch)
        job.run(union_choices_and_positions(*(inbox.stream() for inbox in inboxes)))
    return job.result()
