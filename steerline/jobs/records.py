"""Row-level transformations of the archive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from steerline.analytics import current
from steerline.analytics.feeds import ValidatedPositions
from steerline.analytics.repairs import repair_records
from steerline.functions.clock import epoch_ms_to_timestamp, local_text
from steerline.functions.text import csv_line, marker_label
from steerline.jobs.common import resolve_output_root, read_positions
from steerline.schema import DEFAULT_LINE


def filter_line(
    spark: SparkSession, data_dir: str, line: str = DEFAULT_LINE
) -> DataFrame:
    """Return all records for the given line."""
    return current.filter_line(read_positions(spark, data_dir), line)


def project_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project every record to the seven columns that the map needs."""
    return current.project_positions(read_positions(spark, data_dir))


def epoch_to_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each record's GPS fix time to a timestamp and to the local time string shown in step outputs."""
    fix_times = read_positions(spark, data_dir).select(
        "record_id", epoch_ms_to_timestamp("datahora").alias("fix_time")
    )
    return fix_times.withColumn("local_text", local_text("fix_time"))


def record_to_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each record's identifying fields to a CSV line that round-trips losslessly."""
    line = csv_line("codigo", "linha", "sentido", "trajeto", "datahora")
    return read_positions(spark, data_dir).select("record_id", line.alias("csv_line"))


def popup_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the map marker label for each record."""
    return read_positions(spark, data_dir).select(
        "record_id", marker_label().alias("label")
    )


def position_validation(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write valid records to a clean table, quarantine the rest and return their validation errors."""
    validated = ValidatedPositions(
        spark, resolve_output_root(spark, out, "position-validation")
    )
    validated.write(read_positions(spark, data_dir))
    return validated.quarantine().select("record_id", "feed_id", "faults")


def position_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the corrected values of records with repairable errors."""
    repaired = repair_records(read_positions(spark, data_dir)).filter(
        F.col("repairs") != ""
    )
    return repaired.select(
        "record_id", "latitude", "longitude", "datahora", "linha", "sentido", "repairs"
    )
