"""File ingestion: deduplicate deliveries, process files in order and quarantine malformed ones."""

from abc import abstractmethod
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from steerline.functions.clock import HOUR, period_no, utc_day
from steerline.operators.ordered import Timeline, running_totals, split_skewed_blocks
from steerline.plans.steps import Step, with_fix_time
from steerline.schema import POSITION_DDL, POSITION_FIELDS
from steerline.sources.admission import file_stream_options
from steerline.sources import csv_snapshots, json_snapshots
from steerline.storage.csv_format import MILLISECOND_TIMESTAMP_OPTIONS
from steerline.storage.folders import CommitLog, Location, materialize
from steerline.storage.tables import AppendedTable, VersionedTable
from steerline.streaming.job import DEFAULT_INTERVAL, FileSink, StreamJob
from steerline.streaming.workflow import Options, Workflow

FILE_COLUMNS = ("file_id", "feed_id", "file_name", "modified_at", "body")

_FILE_BATCH_SCHEMA = "file_id bigint, feed_id bigint, batch_no bigint, n_lines bigint, lines_so_far bigint"


def _day_from_file_name() -> Column:
    """Extract the day from a snapshot's file name, used as the partition key for all deliveries of that name."""
    return F.coalesce(
        utc_day(json_snapshots.capture_time()).cast("string"), F.lit("undated")
    )


class DeliveryDeduplicator(StreamJob):
    """Deduplicates snapshots by feed and file name, keeping the first delivery and tracking all in a ledger.

    The ledger is committed last, so a partially failed batch sees the same ledger on retry.
    """

    columns = FILE_COLUMNS

    # Tie-breaker columns for files with the same modification time; the lowest value is kept.
    identity: Sequence[str] = ("file_id",)

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.ledger = VersionedTable(
            spark, f"{root}/ledger", ["name_day"], rebalance=False
        )
        self._runs = CommitLog(Location(spark, f"{root}/runs"))
        self._run_no = None

    @abstractmethod
    def consume(self, files: DataFrame, batch_id: int) -> None:
        """Process the deduplicated files and write the output."""

    def snapshots(self, batch_df: DataFrame) -> DataFrame:
        """Select the snapshot files. All deliveries of a snapshot must be returned with the same ``file_name``."""
        return batch_df.filter(json_snapshots.is_snapshot_name())

    def start(
        self, stream_df: DataFrame, interval: str | None = DEFAULT_INTERVAL
    ) -> StreamingQuery:
        self._run_no = None
        return super().start(stream_df, interval)

    def _this_run(self, batch_id: int) -> int:
        """Return the run number. Runs without input are not counted; retrying a run's first batch reuses its number."""
        if self._run_no is None:
            last_run = self._runs.latest() or {"run_no": 0}
            self._run_no = last_run["run_no"] + (
                last_run.get("first_batch") != batch_id
            )
            self._runs.commit({"run_no": self._run_no, "first_batch": batch_id})
        return self._run_no

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.ledger.has_batch(batch_id):
            return
        files = self.snapshots(batch_df)
        dedup_keys = ["feed_id", "file_name"]
        id_cols = list(self.identity)
        first_id_exprs = (
            F.min(F.struct("modified_at", *id_cols))[name].alias(name)
            for name in id_cols
        )
        first_deliveries_df = files.groupBy(*dedup_keys).agg(
            *first_id_exprs, F.count("*").alias("n_deliveries")
        )
        dated_df = first_deliveries_df.withColumns(
            {
                "name_day": _day_from_file_name(),
                "run_no": F.lit(self._this_run(batch_id)),
            }
        )
        entries_df = materialize(dated_df, "names")
        partitions = (
            self.ledger.partitions_of(entries_df) if self.ledger.exists() else []
        )
        new_entries_df = entries_df.join(
            self.ledger.read_like(entries_df, partitions), dedup_keys, "left_anti"
        )
        self.consume(
            files.join(new_entries_df.select(*id_cols), id_cols, "left_semi"), batch_id
        )
        self.ledger.append(
            entries_df.withColumn("batch_id", F.lit(batch_id).cast("bigint")), batch_id
        )

    def consumed(self) -> DataFrame:
        """Return the ingested file, its run number and the delivery count for each feed and file name."""
        return (
            self.ledger.read()
            .groupBy("feed_id", "file_name")
            .agg(
                F.min_by("file_id", "batch_id").alias("file_id"),
                F.min_by("run_no", "batch_id").alias("run_no"),
                F.sum("n_deliveries").alias("n_deliveries"),
            )
        )


class SnapshotLoader(DeliveryDeduplicator):
    """Loads the records of deduplicated JSON snapshots into an archive table."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.archive = VersionedTable(
            spark, f"{root}/archive", ["name_day"], rebalance=False
        )

    def consume(self, files: DataFrame, batch_id: int) -> None:
        snapshots_df = files.select(
            "feed_id", "file_id", _day_from_file_name().alias("name_day"), "body"
        )
        self.archive.append(json_snapshots.json_records(snapshots_df), batch_id)

    def result(self) -> DataFrame:
        """Return the ledger with each file's archived record count."""
        counts_df = (
            self.archive.read().groupBy("file_id").agg(F.count("*").alias("n_records"))
        )
        ledger_df = self.consumed()
        return (
            ledger_df.join(counts_df, "file_id", "left")
            .select(*ledger_df.columns, "n_records")
            .fillna({"n_records": 0})
        )


class SnapshotConverter(DeliveryDeduplicator):
    """Converts JSON snapshots to CSV, skipping error responses and quarantining malformed bodies.

    Output is partitioned by day, with the feed and snapshot name stored as columns, so downstream
    streams have few directories to list. ``file_per_snapshot`` gives each snapshot its own partition,
    which is only suitable for small feeds.
    """

    def __init__(self, spark: SparkSession, root: str, file_per_snapshot: bool = False):
        super().__init__(spark, root)
        records_ddl = f"feed_id bigint, name_day string, csv_name string, file_id bigint, record_no int, {POSITION_DDL}"
        partition_cols = [
            "name_day",
            *(["feed_id", "csv_name"] if file_per_snapshot else []),
        ]
        self.converted = AppendedTable(
            spark, f"{root}/csv", StructType.fromDDL(records_ddl), "csv", partition_cols
        )
        quarantine_schema = StructType.fromDDL(
            "file_id bigint, feed_id bigint, file_name string, body string"
        )
        self.broken = AppendedTable(spark, f"{root}/broken", quarantine_schema)

    def consume(self, files: DataFrame, batch_id: int) -> None:
        documents_df = json_snapshots.parse_documents(files.drop("modified_at"))
        documents_df = documents_df.withColumn(
            "body", F.when(~F.col("well_formed"), F.col("body"))
        ).persist()
        try:
            csv_name = F.regexp_replace("file_name", r"\.json\z", ".csv")
            snapshots_df = documents_df.withColumns(
                {"csv_name": csv_name, "name_day": _day_from_file_name()}
            )
            self.converted.append(
                json_snapshots.explode_records(snapshots_df), batch_id
            )
            self.broken.append(documents_df.filter(~F.col("well_formed")), batch_id)
        finally:
            documents_df.unpersist()

    def result(self) -> DataFrame:
        """Read the converted records from the CSV output."""
        return self.converted.read().drop("name_day")

    def snapshot(self, feed_id: int, base_name: str) -> DataFrame:
        """Read one snapshot's records, scanning only the partitions for its day."""
        day = (
            self.spark.range(1)
            .withColumn("file_name", F.lit(f"{base_name}.json"))
            .select(_day_from_file_name())
            .first()[0]
        )
        predicate = (
            (F.col("feed_id") == feed_id)
            & (F.col("name_day") == day)
            & (F.col("csv_name") == f"{base_name}.csv")
        )
        return self.converted.read().filter(predicate).drop("name_day")


def json_workflow(
    files: DataFrame,
    steps: Sequence[Step | str] | None,
    root: str,
    options: Options = Options(),
) -> Workflow:
    """Build a workflow over a stream of JSON snapshot files, converting them as they arrive.

    The first step receives ``feed_id``, ``file_id`` and the position fields, with ``datahora`` as a timestamp.
    """
    if files is None or not files.isStreaming:
        raise ValueError("a workflow needs a streaming source")
    converter = SnapshotConverter(files.sparkSession, f"{root}/conversion")
    converted_df = converter.converted.stream(
        **file_stream_options(1 if options.single_file else None)
    )
    source_df = with_fix_time(
        converted_df.select("feed_id", "file_id", *POSITION_FIELDS)
    )
    return Workflow(
        source_df,
        steps,
        root,
        options,
        upstream=[lambda interval: converter.start(files, interval)],
    )


def read_header_report(spark: SparkSession, root: str) -> DataFrame:
    """Return the files that the :func:`csv_workflow` at ``root`` skipped because of an unexpected header."""
    report_sink = FileSink(spark, f"{root}/other-headers")
    return report_sink.read(
        "file_id bigint, feed_id bigint, file_name string, header string"
    )


def csv_workflow(
    files: DataFrame,
    steps: Sequence[Step | str] | None,
    root: str,
    options: Options = Options(),
) -> Workflow:
    """Build a workflow over a stream of CSV snapshot files, dropping malformed lines before the first step.

    The first step receives the same columns as in :func:`json_workflow`. Files with an unexpected
    header are skipped and listed by :func:`read_header_report`.
    """
    if files is None or not files.isStreaming:
        raise ValueError("a workflow needs a streaming source")
    source_df = with_fix_time(
        csv_snapshots.drop_malformed(files.select("feed_id", "file_id", "body"))
    )
    unexpected_headers_df = csv_snapshots.find_unexpected_headers(
        files.select("file_id", "feed_id", "file_name", "body")
    )
    report_sink = FileSink(files.sparkSession, f"{root}/other-headers")
    options = replace(
        options,
        output_options=MILLISECOND_TIMESTAMP_OPTIONS | dict(options.output_options),
    )
    return Workflow(
        source_df,
        steps,
        root,
        options,
        upstream=[lambda interval: report_sink.start(unexpected_headers_df, interval)],
    )


class FileBatchAssigner(StreamJob):
    """Assigns each file a sequential batch number within its feed, oldest first.

    One micro-batch processes many of these logical batches, because one trigger per file would not
    scale with the number of feeds. Per-feed running totals preserve the numbering across restarts.
    """

    columns = FILE_COLUMNS

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.batches = AppendedTable(
            spark, f"{root}/batches", StructType.fromDDL(_FILE_BATCH_SCHEMA)
        )
        self.totals = VersionedTable(spark, f"{root}/totals")

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.totals.has_batch(batch_id):
            return
        files = materialize(
            batch_df.withColumn("n_lines", csv_snapshots.count_lines()).drop("body"),
            "files",
        )
        increments_df = files.groupBy("feed_id").agg(
            F.count("*").alias("files_before"), F.sum("n_lines").alias("lines_before")
        )
        oldest_first = Timeline(
            ["feed_id"],
            ["modified_at", "file_name", "file_id"],
            period_no("modified_at", HOUR),
        )
        numbered_df = running_totals(
            *split_skewed_blocks(files, oldest_first),
            files=F.lit(1),
            lines=F.col("n_lines"),
        )
        assignments_df = numbered_df.join(
            self.totals.read_like(increments_df), "feed_id", "left"
        ).select(
            "file_id",
            "feed_id",
            (F.coalesce("files_before", F.lit(0)) + F.col("files") - 1).alias(
                "batch_no"
            ),
            "n_lines",
            (F.coalesce("lines_before", F.lit(0)) + F.col("lines")).alias(
                "lines_so_far"
            ),
        )
        self.batches.append(assignments_df, batch_id)
        self.totals.merge(increments_df, lambda df: _sum_by(df, "feed_id"), batch_id)

    def result(self) -> DataFrame:
        """Return the file-to-batch assignments."""
        return self.batches.read()


def _sum_by(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in df.columns if name not in keys)
    )


def union_snapshot_records(json_files: DataFrame, csv_files: DataFrame) -> DataFrame:
    """Union JSON and CSV snapshot records into one schema, with a ``format`` column identifying the source."""
    columns = ["feed_id", "file_id", *POSITION_FIELDS]
    json_df = json_snapshots.json_records(json_files).select(
        F.lit("json").alias("format"), *columns
    )
    csv_df = csv_snapshots.csv_records(csv_files).select(
        F.lit("csv").alias("format"), *columns
    )
    return json_df.unionByName(csv_df)


class SourceCounts(StreamJob):
    """Maintains running counts per feed and line over the output of :func:`union_snapshot_records`."""

    columns = ("format", "feed_id", "file_id", "linha")

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.counts = VersionedTable(spark, f"{root}/counts")

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        file_counts_df = batch_df.groupBy(*self.columns).agg(
            *(
                F.count_if(F.col("format") == name).alias(f"n_{name}")
                for name in ("json", "csv")
            )
        )
        increments_df = file_counts_df.select(
            "feed_id",
            "linha",
            "n_json",
            "n_csv",
            F.lit(1).cast("bigint").alias("n_files"),
        )
        self.counts.merge(
            increments_df, lambda df: _sum_by(df, "feed_id", "linha"), batch_id
        )

    def result(self) -> DataFrame:
        """Return record counts by source format and the number of contributing files, per feed and line."""
        return self.counts.read()
