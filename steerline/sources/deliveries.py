"""Read an inbox with one numbered folder per feed, where the same file name can be delivered more than once.

A file named ``<microseconds>~<id>~<name>`` encodes its delivery time and id. Other files fall back to their
modification time and a hash of their relative path. ``delivery`` is that path: the feed folder and the stored name.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from steerline.sources.admission import file_stream_options
from steerline.sources.folders import LISTING_SCHEMA, stream_noted
from steerline.sources.listing import is_pyarrow_supported, list_files
from steerline.storage.folders import Location, materialize

_DELIVERY_PREFIX_PATTERN = r"\A(-?\d{1,18})~(-?\d{1,19})~"


def _parse_delivery_metadata(listing: DataFrame, *extra_columns) -> DataFrame:
    relative_path = F.substring_index("path", "/", -2)
    stored_name = F.substring_index("path", "/", -1)
    micros, file_id = (
        F.regexp_extract(stored_name, _DELIVERY_PREFIX_PATTERN, group).try_cast(
            "bigint"
        )
        for group in (1, 2)
    )
    return listing.select(
        relative_path.alias("delivery"),
        F.coalesce(file_id, F.xxhash64(relative_path)).alias("file_id"),
        F.substring_index(relative_path, "/", 1).try_cast("bigint").alias("feed_id"),
        F.regexp_replace(stored_name, _DELIVERY_PREFIX_PATTERN, "").alias("file_name"),
        F.coalesce(F.timestamp_micros(micros), "modificationTime").alias("modified_at"),
        *extra_columns,
    ).filter(F.col("feed_id").isNotNull())


def stream_deliveries(
    spark: SparkSession,
    inbox: str,
    pattern: str,
    files_per_batch: int | None,
    manifest_dir: str | None = None,
) -> DataFrame:
    """Stream the files that match a glob pattern, with their contents as ``body``. Spark skips empty files.

    With ``manifest_dir``, the executors list and read the files, see :func:`steerline.sources.folders.stream_noted`.
    """
    if manifest_dir and files_per_batch is not None:
        raise ValueError("notes are for taking all waiting files")
    folder = Location(spark, inbox)
    if manifest_dir and is_pyarrow_supported(folder):
        feeds = [
            name for name in folder.names() if name.strip().lstrip("+-").isdecimal()
        ]
        listing = stream_noted(
            materialize(list_files(folder, feeds, pattern), "listing"),
            folder,
            manifest_dir,
        )
    else:
        reader = spark.readStream.format("binaryFile").schema(LISTING_SCHEMA)
        listing = reader.options(
            **file_stream_options(files_per_batch), pathGlobFilter=pattern
        ).load(f"{inbox}/*")
    return _parse_delivery_metadata(
        listing, F.make_valid_utf8(F.col("content").cast("string")).alias("body")
    )


def list_deliveries(spark: SparkSession, inbox: str) -> DataFrame:
    """List all current files, including empty ones, with their ``length``. Feed folders are listed on the executors."""
    folder = Location(spark, inbox)
    uri = folder.uri()
    feeds = folder.names() if folder.exists() else []

    def list_feed_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = FileSystem.from_uri(uri)
        for path in (
            f"{root}/{feed}" for batch in batches for feed in batch["feed"].to_pylist()
        ):
            entries = (
                []
                if file_system.get_file_info(path).is_file
                else file_system.get_file_info(FileSelector(path))
            )
            files = [
                {"path": file.path, "length": file.size, "ns": file.mtime_ns}
                for file in entries
                if file.is_file
            ]
            if files:
                yield pa.RecordBatch.from_pylist(files)

    feeds_df = spark.createDataFrame(pa.table({"feed": pa.array(feeds, pa.string())}))
    listing = feeds_df.mapInArrow(list_feed_files, "path string, length long, ns long")
    return _parse_delivery_metadata(
        listing.withColumn(
            "modificationTime", F.timestamp_millis(F.expr("ns div 1000000"))
        ),
        "length",
    )
