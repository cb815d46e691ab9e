"""Input readers and output directory helpers shared by the jobs."""

from pyspark.sql import DataFrame, SparkSession

from steerline.sources.archive import read_table
from steerline.sources.inbox import compute_split_points, split_by_arrival, split_at
from steerline.storage.folders import create_scratch_folder


def read_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived position records."""
    return read_table(spark, data_dir, "bus_positions")


def files(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table of raw files for parsing.

    Text compresses about tenfold, so the table is repartitioned if it has fewer input partitions than cores.
    """
    df = read_table(spark, data_dir, table)
    parallelism = spark.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, "file_id")
        if df.rdd.getNumPartitions() < parallelism
        else df
    )


def read_position_batches(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read the archived position records as batches in ingestion order."""
    return split_by_arrival(read_positions(spark, data_dir), "record_id")


def read_file_batches(
    spark: SparkSession, data_dir: str, table: str, num_batches: int = 2
) -> list[DataFrame]:
    """Read a table of raw files as batches, oldest first."""
    split_points = compute_split_points(
        read_table(spark, data_dir, table), "modified_at", num_batches
    )
    return split_at(files(spark, data_dir, table), "modified_at", split_points)


def resolve_output_root(spark: SparkSession, out: str | None, job_name: str) -> str:
    """Return ``out`` if set, otherwise a new scratch directory for the job."""
    return str(out) if out else create_scratch_folder(spark, job_name)
