"""Reports on feed health and steering effectiveness."""

from pyspark.sql import DataFrame, SparkSession

from steerline.analytics import feeds, steering
from steerline.jobs.common import read_positions
from steerline.sources.archive import read_table


def feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the intervals in which a feed returned only errors or no data."""
    return feeds.feed_outages(read_table(spark, data_dir, "snapshot_log"))


def feed_health_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly polling metrics for each feed."""
    return feeds.compute_feed_health(
        read_table(spark, data_dir, "snapshot_log"), read_positions(spark, data_dir)
    )


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each snapshot with the previous one."""
    return feeds.snapshot_changes(
        read_table(spark, data_dir, "snapshot_log"), read_positions(spark, data_dir)
    )


def frozen_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vehicles that stay on the map only because the feed repeats a stale GPS fix."""
    return feeds.find_frozen_vehicles(read_positions(spark, data_dir))


def approx_fix_age_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of GPS fix age at capture time, to help choose watermark delays for streaming steps."""
    return feeds.compute_fix_age_quantiles(read_positions(spark, data_dir))


def steering_wait(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the latency between a user choosing a line and its first vehicle appearing on the map."""
    snapshot_log = read_table(spark, data_dir, "snapshot_log")
    choices = read_table(spark, data_dir, "line_choices")
    return steering.steering_wait(
        read_positions(spark, data_dir), snapshot_log, choices
    )


def steering_missed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the historical records of each chosen line that forward-only steering missed."""
    snapshot_log = read_table(spark, data_dir, "snapshot_log")
    choices = read_table(spark, data_dir, "line_choices")
    return steering.count_missed_records(
        read_positions(spark, data_dir), snapshot_log, choices
    )
