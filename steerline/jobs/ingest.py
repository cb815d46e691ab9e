"""Jobs that ingest raw JSON and CSV files into records."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from steerline.jobs.common import read_file_batches, files, resolve_output_root
from steerline.schema import POSITION_FIELDS
from steerline.sources import csv_snapshots, json_snapshots
from steerline.sources.inbox import Inbox, split_at
from steerline.storage.tables import VersionedTable
from steerline.streaming.ingest import (
    FileBatchAssigner,
    SnapshotConverter,
    SnapshotLoader,
    SourceCounts,
    union_snapshot_records,
)


def snapshot_validation(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Classify every raw snapshot file. Invalid files keep their bodies, in the ``status=invalid`` partition."""
    classified = json_snapshots.classify_snapshots(files(spark, data_dir, "json_files"))
    table = VersionedTable(
        spark,
        resolve_output_root(spark, out, "snapshot-validation"),
        ["status"],
        rebalance=False,
    )
    table.replace(
        classified.withColumn(
            "body", F.when(F.col("status") == "invalid", F.col("body"))
        )
    )
    return table.read().select(
        "file_id", "feed_id", "status", "n_records", "message", "captured_at"
    )


def skip_error_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the files that contain an array of records, with their record counts."""
    documents = json_snapshots.parse_documents(
        files(spark, data_dir, "json_files"), POSITION_FIELDS[:1]
    )
    valid_documents = json_snapshots.skip_error_snapshots(documents)
    return valid_documents.select(
        "file_id", "feed_id", "file_name", F.array_size("records").alias("n_records")
    )


def explode_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each valid JSON body into one typed row per record."""
    return json_snapshots.json_records(
        files(spark, data_dir, "json_files").select("file_id", "body")
    )


def record_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each feed's record fields and report where a header inferred from the first record would miss one."""
    return json_snapshots.profile_record_keys(files(spark, data_dir, "json_files"))


def convert_snapshots(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Convert each JSON snapshot to CSV once, and read the CSV back."""
    converter = SnapshotConverter(
        spark, resolve_output_root(spark, out, "convert-snapshots")
    )
    converted = converter.play_back(read_file_batches(spark, data_dir, "json_files"))
    return converted.select("feed_id", "csv_name", "record_no", *POSITION_FIELDS)


def consume_once(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    first_run_at: datetime = datetime(2025, 3, 16, 11, tzinfo=UTC),
) -> DataFrame:
    """Load snapshots incrementally in three runs, the last with no new input, and return the ingestion ledger."""
    root = resolve_output_root(spark, out, "consume-once")
    snapshots = files(spark, data_dir, "json_files")
    inbox = Inbox(spark, f"{root}/inbox", snapshots.schema)
    for batch in split_at(snapshots, "modified_at", [F.lit(first_run_at)]):
        inbox.deliver(batch)
        SnapshotLoader(spark, root).run(inbox.stream())
    loader = SnapshotLoader(spark, root)
    loader.run(inbox.stream())
    return loader.result()


def csv_infer_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each feed's column names and types; ``csv_snapshots.build_feed_schema`` turns them into a stream schema."""
    return csv_snapshots.infer_columns(files(spark, data_dir, "csv_files")).drop(
        "place"
    )


def drop_malformed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed records for the CSV lines that the first step accepts."""
    return csv_snapshots.drop_malformed(
        files(spark, data_dir, "csv_files").select("file_id", "body")
    )


def csv_malformed_rows(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Quarantine the CSV lines that the first step drops, each with its rejection reason."""
    quarantine = VersionedTable(
        spark, resolve_output_root(spark, out, "csv-quarantine")
    )
    quarantine.replace(
        csv_snapshots.find_malformed_lines(
            files(spark, data_dir, "csv_files").select("file_id", "body")
        )
    )
    return quarantine.read()


def csv_load_by_header(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Load CSV files of any layout into one table. Malformed lines are kept as raw text under ``part=set_aside``."""
    lines = csv_snapshots.parse_lines_by_header(
        files(spark, data_dir, "csv_files").select("file_id", "body")
    )
    is_valid = F.col("fits")
    value_columns = [*POSITION_FIELDS, "extra"]
    table = VersionedTable(
        spark, resolve_output_root(spark, out, "csv-load"), ["part"], rebalance=False
    )
    table.replace(
        lines.withColumns(
            {
                "part": F.when(is_valid, "records").otherwise("set_aside"),
                "line_text": F.when(~is_valid, F.col("line_text")),
                **{name: F.when(is_valid, F.col(name)) for name in value_columns},
            }
        ).drop("fits")
    )
    return table.read(["records"]).select("file_id", "line_no", *value_columns)


def file_per_batch(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Assign each feed's CSV files to batches, one per batch and oldest first, and record the assignments."""
    assigner = FileBatchAssigner(
        spark, resolve_output_root(spark, out, "file-per-batch")
    )
    return assigner.play_back(read_file_batches(spark, data_dir, "csv_files"))


def stream_union_sources(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Count records per feed and line over the union of the JSON and CSV snapshot streams."""
    root = resolve_output_root(spark, out, "union-sources")
    job = SourceCounts(spark, root)
    tables = ("json_files", "csv_files")
    inboxes = [
        Inbox(spark, f"{root}/{table}", "file_id bigint, feed_id bigint, body string")
        for table in tables
    ]
    for batches in zip(
        *(read_file_batches(spark, data_dir, table) for table in tables)
    ):
        for inbox, batch in zip(inboxes, batches):
            inbox.deliver(batch.select("file_id", "feed_id", "body"))
        job.run(union_snapshot_records(*(inbox.stream() for inbox in inboxes)))
    return job.result()
