"""Read the Parquet tables in an archive folder with explicit schemas."""

from pyspark.sql import DataFrame, SparkSession

from steerline.schema import POSITION_DDL
from steerline.sources.admission import NO_FILE_AGE_LIMIT

_FILE_COLUMNS = (
    "file_id bigint, feed_id bigint, file_name string, modified_at timestamp"
)

SCHEMAS = {
    "bus_positions": f"record_id bigint, snapshot_id bigint, feed_id bigint, captured_at timestamp, {POSITION_DDL}",
    "snapshot_log": (
        "snapshot_id bigint, feed_id bigint, file_name string, "
        "captured_at timestamp, arrived_at timestamp, message string"
    ),
    "json_files": f"{_FILE_COLUMNS}, body string",
    "csv_files": f"{_FILE_COLUMNS}, body string",
    "result_files": f"{_FILE_COLUMNS}, batch_id bigint, body string",
    "line_choices": "choice_id bigint, feed_id bigint, chosen_at timestamp, linha string",
    "line_menu": "entry_id bigint, linha string",
    "stations": "station_id bigint, nome string, latitude double, longitude double",
    "routes": (
        "id_migracao_trajeto double, linha string, sentido string, "
        "shape array<struct<latitude double, longitude double>>"
    ),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``<data_dir>/<name>.parquet``, which may be a single file or a folder."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an archive table as a stream. Uses a glob because the file source rejects a path to a single file."""
    return (
        spark.readStream.schema(SCHEMAS[name])
        .options(**NO_FILE_AGE_LIMIT)
        .parquet(f"{data_dir}/{name}.parque[t]")
    )
