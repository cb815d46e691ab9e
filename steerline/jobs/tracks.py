"""Reports on the GPS tracks of individual vehicles."""

from pyspark.sql import DataFrame, SparkSession

from steerline.analytics import tracks
from steerline.analytics.simplify import simplify_tracks
from steerline.jobs.common import read_positions


def vehicle_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each vehicle's track into trips along a single line and direction."""
    return tracks.segment_trips(read_positions(spark, data_dir))


def vehicle_daily_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vehicle's distance and tracked time per day."""
    return tracks.compute_daily_distance(read_positions(spark, data_dir))


def gps_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outlier GPS fixes that jump off the track and back, which the map should hide."""
    return tracks.gps_jumps(read_positions(spark, data_dir))


def track_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each vehicle's track to one position per whole minute, for smooth playback."""
    return tracks.resample_tracks(read_positions(spark, data_dir))


def track_simplify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simplify each vehicle's daily track to the GPS fixes needed to draw it."""
    return simplify_tracks(read_positions(spark, data_dir))
