"""Shared building blocks for streaming jobs: checkpoints, triggers and result storage."""

import json
from abc import ABC, abstractmethod
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from steerline.sources.inbox import Inbox
from steerline.storage import csv_format
from steerline.storage.folders import Location, scratch_scope
from steerline.storage.sink_log import commit_batch

DEFAULT_INTERVAL = "5 seconds"


def with_trigger(writer: DataStreamWriter, interval: str | None) -> DataStreamWriter:
    """Set a processing-time trigger, or an ``availableNow`` trigger if ``interval`` is None."""
    return (
        writer.trigger(availableNow=True)
        if interval is None
        else writer.trigger(processingTime=interval)
    )


class FileSink:
    """A streaming file sink whose files become visible to readers only after their micro-batch commits."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        file_format: str = "parquet",
        options: dict | None = None,
    ):
        self.spark = spark
        self.root = root
        self.path = f"{root}/data"
        self.checkpoint = f"{root}/checkpoint"
        self.file_format = file_format
        self.options = options or {}

    def start(
        self,
        stream_df: DataFrame,
        interval: str | None = DEFAULT_INTERVAL,
        query_name: str | None = None,
        single_file: bool = False,
    ) -> StreamingQuery:
        """Start appending a stream to the sink, resuming from the checkpoint.

        ``single_file`` writes each batch as one file (header-only if the batch is empty), so each file
        is a complete snapshot. A single task then writes the batch, so use it only for small batches.
        """
        writer = (
            (stream_df.repartition(1) if single_file else stream_df)
            .writeStream.queryName(query_name or self.path)
            .outputMode("append")
            .format(self.file_format)
            .options(
                **(
                    csv_format.write_options(self.file_format, len(stream_df.columns))
                    | self._options(single_file)
                )
            )
            .option("checkpointLocation", self.checkpoint)
        )
        return with_trigger(writer, interval).start(self.path)

    def append(self, df: DataFrame, batch_id: int, single_file: bool = False) -> None:
        """Commit a batch DataFrame as micro-batch ``batch_id``, unless that batch is already committed."""
        df = df.repartition(1) if single_file else df
        commit_batch(
            df, self.path, batch_id, self.file_format, self._options(single_file)
        )

    def read(self, schema: StructType | str) -> DataFrame:
        """Read the committed rows, ignoring uncommitted files in the directory."""
        return self._load(self.spark.read, schema)

    def read_by_header(self) -> DataFrame:
        """Read committed CSV output as strings, taking column names from the header."""
        return self.spark.read.options(**csv_format.READ_OPTIONS).csv(self.path)

    def stream(self, schema: StructType | str, **options: str) -> DataFrame:
        """Read the committed rows as a stream. Start it after the query that writes them."""
        return self._load(self.spark.readStream.options(**options), schema)

    def _options(self, single_file: bool) -> dict:
        return (csv_format.NO_FILE_ROW_LIMIT if single_file else {}) | self.options

    def _load(self, reader, schema: StructType | str) -> DataFrame:
        options = csv_format.read_options(self.file_format)
        return (
            reader.format(self.file_format)
            .options(**options)
            .schema(schema)
            .load(self.path)
        )


def list_latest_batch_files(spark: SparkSession, path: str) -> list[str] | None:
    """List the files written by a file sink's latest committed batch, or return None if ``path`` is not a file sink.

    Every tenth metadata log entry is a compaction that includes all earlier files, so those are subtracted.
    """
    metadata_log = Location(spark, f"{path}/_spark_metadata")
    if not metadata_log.exists():
        return None

    def read_file_paths(entry: str) -> set[str]:
        return {
            unquote(json.loads(line)["path"])
            for line in (metadata_log / entry).read_text().splitlines()[1:]
        }

    log_entries = sorted(
        (int(name.partition(".")[0]), name)
        for name in metadata_log.names()
        if name[0].isdigit()
    )
    latest_entry, *earlier_entries = [name for _, name in reversed(log_entries)] or [
        None
    ]
    files = read_file_paths(latest_entry) if latest_entry else set()
    for entry in (
        earlier_entries if latest_entry and latest_entry.endswith(".compact") else ()
    ):
        files -= read_file_paths(entry)
        if entry.endswith(".compact"):
            break
    return sorted(files)


class StreamRunner(ABC):
    """Base class for jobs that read ``columns`` from a stream and store a result under ``root``."""

    columns: Sequence[str] = ("*",)

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root)

    @abstractmethod
    def start(
        self, stream_df: DataFrame, interval: str | None = DEFAULT_INTERVAL
    ) -> StreamingQuery:
        """Start the streaming query, resuming from the checkpoint."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result."""

    def run(self, stream_df: DataFrame) -> None:
        """Process all available data in the stream, then stop."""
        self.start(stream_df, interval=None).awaitTermination()

    def play_back(self, deliveries: Sequence[DataFrame]) -> DataFrame:
        """Replay archived deliveries as a stream, restarting the query after each, and return the result.

        The first column is the row key. Rows already ingested by an earlier replay are skipped.
        """
        key_col, *_ = deliveries[0].columns
        value_cols = [
            name
            for name in deliveries[0].select(*self.columns).columns
            if name != key_col
        ]
        projected_dfs = [df.select(key_col, *value_cols) for df in deliveries]
        inbox = Inbox(self.spark, f"{self.root}/inbox", projected_dfs[0].schema)
        for df in projected_dfs:
            inbox.deliver(df)
            self.run(inbox.stream())
        return self.result()


class StreamJob(StreamRunner):
    """A job that incrementally updates tables from each micro-batch.

    The tables hold the job's state. Spark's state store needs a watermark to evict state, which
    drops late rows, and snapshots arrive hours late. A time-partitioned table retains full history
    while each batch touches only the affected partitions. Every write records its batch ID, so
    retrying a batch after a failure is idempotent.
    """

    @abstractmethod
    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch, projected to the job's ``columns``, to the tables."""

    def start(
        self, stream_df: DataFrame, interval: str | None = DEFAULT_INTERVAL
    ) -> StreamingQuery:
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope():
                self.absorb(batch_df, batch_id)

        writer = (
            stream_df.select(*self.columns)
            .writeStream.queryName(f"{type(self).__name__} at {self.root}")
            .foreachBatch(process_batch)
            .option("checkpointLocation", f"{self.root}/checkpoint")
        )
        return with_trigger(writer, interval).start()
