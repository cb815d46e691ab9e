"""Append batch results to the output of a streaming file sink."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from steerline.storage import csv_format
from steerline.storage.folders import Location

_EXECUTION = "org.apache.spark.sql.execution"
_FORMATS = {
    "parquet": "parquet.ParquetFileFormat",
    "csv": "csv.CSVFileFormat",
    "json": "json.JsonFileFormat",
    "orc": "orc.OrcFileFormat",
}


def prepare_output(spark: SparkSession, path: str) -> None:
    """Create an empty metadata log, so that the folder can be read or streamed before the first batch."""
    Location(spark, f"{path}/_spark_metadata").make_folder()


def commit_batch(
    df: DataFrame,
    path: str,
    batch_id: int,
    file_format: str = "parquet",
    options: Mapping[str, str] | None = None,
    partition_by: Sequence[str] = (),
) -> None:
    """Write a DataFrame as one micro-batch of a file sink. Batch IDs count up from 0, and repeating one is a no-op.

    Batch and streaming readers find committed files in the sink's metadata log without listing folders. PySpark can
    only start this sink on a stream, so this calls Spark's internal sink class and is the only place that references it.
    """
    spark = df.sparkSession
    jvm = spark._jvm
    default_options = csv_format.write_options(
        file_format, len(df.columns) - len(partition_by)
    )
    sink = getattr(jvm, f"{_EXECUTION}.streaming.sinks.FileStreamSink")(
        spark._jsparkSession,
        path,
        getattr(jvm, f"{_EXECUTION}.datasources.{_FORMATS[file_format]}")(),
        jvm.PythonUtils.toSeq(list(partition_by)),
        jvm.PythonUtils.toScalaMap(default_options | dict(options or {})),
    )
    sink.addBatch(batch_id, df._jdf)
