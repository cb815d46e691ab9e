"""Workflows for feeds that are not restricted to one file format or to the nine position fields."""

from abc import abstractmethod
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from steerline.plans.steps import Step, as_steps, with_fix_time
from steerline.schema import POSITION_DDL, POSITION_FIELDS
from steerline.sources.admission import file_stream_options
from steerline.sources import csv_snapshots, json_snapshots
from steerline.sources.open_csv import OpenCsv
from steerline.storage.folders import CommitLog, Location
from steerline.storage.tables import AppendedTable
from steerline.streaming.ingest import DeliveryDeduplicator
from steerline.streaming.workflow import Options, Workflow, load_saved_steps

# Maximum number of JSON keys promoted to columns at a time.
_KEY_COLUMNS = 64


def _find_referenced_names(
    spark: SparkSession, root: str, steps: Sequence[Step | str] | None
) -> set[str]:
    """Return the lowercase names that may be column references in ``steps``, defaulting to the saved steps."""
    return set().union(
        *(
            step.names()
            for step in (as_steps(steps) if steps else load_saved_steps(spark, root))
        )
    )


class _SnapshotRecordsJob(DeliveryDeduplicator):
    """Writes each snapshot's records once to a table that a workflow's first step streams from."""

    schema: str

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.records = AppendedTable(
            spark, f"{root}/records", StructType.fromDDL(self.schema)
        )

    @abstractmethod
    def parse(self, files: DataFrame) -> DataFrame:
        """Parse snapshot files into records."""

    def consume(self, files: DataFrame, batch_id: int) -> None:
        self.records.append(self.parse(files), batch_id)

    def result(self) -> DataFrame:
        return self.records.read()

    @classmethod
    def workflow(
        cls,
        files: DataFrame,
        steps: Sequence[Step | str] | None,
        root: str,
        options: Options,
        *extra_columns: Column,
    ) -> Workflow:
        """Build a workflow whose first step reads the parsed records plus ``extra_columns``."""
        if files is None or not files.isStreaming:
            raise ValueError("a workflow needs a streaming source")
        job = cls(files.sparkSession, f"{root}/conversion")
        records = job.records.stream(
            **file_stream_options(1 if options.single_file else None)
        )
        source = with_fix_time(records).select("*", *extra_columns)
        return Workflow(
            source,
            steps,
            root,
            options,
            upstream=[lambda interval: job.start(files, interval)],
        )


class _JsonRecordsJob(_SnapshotRecordsJob):
    schema = f"feed_id bigint, file_id bigint, record_no int, {POSITION_DDL}, extra map<string, string>"

    def parse(self, files: DataFrame) -> DataFrame:
        return json_snapshots.json_records_with_extras(
            files.select("feed_id", "file_id", "body")
        )


class _MixedFormatRecordsJob(_SnapshotRecordsJob):
    schema = f"source string, feed_id bigint, file_id bigint, {POSITION_DDL}"
    identity = ("is_csv", "file_id")

    def snapshots(self, batch: DataFrame) -> DataFrame:
        is_csv = F.col("file_name").endswith(".csv")
        json_name = F.regexp_replace("file_name", r"\.csv\z", ".json")
        return super().snapshots(
            batch.withColumns({"is_csv": is_csv, "file_name": json_name})
        )

    def parse(self, files: DataFrame) -> DataFrame:
        def parse_format(file_format: str, parser) -> DataFrame:
            matching_files = files.filter(
                F.col("is_csv") == (file_format == "csv")
            ).select("feed_id", "file_id", "body")
            return parser(matching_files).select(
                F.lit(file_format).alias("source"),
                "feed_id",
                "file_id",
                *POSITION_FIELDS,
            )

        return parse_format("json", json_snapshots.json_records).unionByName(
            parse_format("csv", csv_snapshots.csv_records)
        )


def _select_key_columns(
    present: DataFrame, root: str, referenced_names: set[str]
) -> list[str]:
    """Select and save the JSON keys to expose as columns: initially the most common, plus any a step references."""
    log = CommitLog(Location(present.sparkSession, f"{root}/key-columns"))
    last_commit = log.latest()
    is_referenced = F.lower("key").isin(*referenced_names)
    key_counts = json_snapshots.count_files_per_key(present).filter(
        is_referenced | F.lit(last_commit is None)
    )
    reserved = {"", *StructType.fromDDL(_JsonRecordsJob.schema).names}
    keys_by_name = {key.lower(): key for key in (last_commit or {"keys": ()})["keys"]}
    for key, _ in key_counts.orderBy(
        is_referenced.desc(), F.desc("n_files"), "key"
    ).take(len(reserved) + _KEY_COLUMNS):
        keys_by_name.setdefault(key.lower(), key)
    keys = [key for name, key in keys_by_name.items() if name not in reserved]
    log.commit({"keys": keys})
    return keys


def open_json_workflow(
    files: DataFrame,
    steps: Sequence[Step | str] | None,
    root: str,
    options: Options = Options(),
    present: DataFrame | None = None,
) -> Workflow:
    """Build a workflow over JSON snapshots that preserves every key, including those a feed adds later.

    The first step receives ``feed_id``, ``file_id``, ``record_no``, the position fields and ``extra``, a map of
    all other keys that have a value, e.g. ``extra['ignicao']``, so new keys never change the schema. Keys found
    in the ``present`` files on the first run also become string columns, so a step can use ``ignicao`` directly.
    """
    keys = (
        []
        if present is None
        else _select_key_columns(
            present, root, _find_referenced_names(present.sparkSession, root, steps)
        )
    )
    return _JsonRecordsJob.workflow(
        files, steps, root, options, *(F.col("extra")[key].alias(key) for key in keys)
    )


def mixed_workflow(
    files: DataFrame,
    steps: Sequence[Step | str] | None,
    root: str,
    options: Options = Options(),
) -> Workflow:
    """Build a workflow over a single stream of ``*.json`` and ``*.csv`` snapshots.

    Each feed's files are deduplicated by name, ignoring the extension. The first is kept, preferring JSON on a
    tie. The first step receives ``source``, ``feed_id``, ``file_id`` and the position fields.
    """
    return _MixedFormatRecordsJob.workflow(files, steps, root, options)


def inferred_csv_workflow(
    present: DataFrame,
    files: DataFrame,
    steps: Sequence[Step | str] | None,
    root: str,
    options: Options = Options(),
    expected: Sequence[str] = (),
    dialect: OpenCsv = OpenCsv(),
) -> Workflow:
    """Build a workflow over a stream of CSV snapshots, inferring the schema from the ``present`` files.

    The first step receives ``feed_id``, ``file_id``, ``modified_at``, ``line_no``, every header column that a step
    references, and other header columns as ``dialect`` allows. The position fields and the ``expected`` columns
    exist even before a feed sends them. Later files are read with the same schema. Reopening the root infers the
    schema again and replays the steps if it has changed.
    """
    default_types = dict.fromkeys((*POSITION_FIELDS, *expected), "string")
    required_names = set(map(str.lower, default_types)) | _find_referenced_names(
        files.sparkSession, root, steps
    )
    types = (
        default_types
        | dialect.column_types(present, required_names)
        | {"datahora": "epoch"}
    )
    source = with_fix_time(
        dialect.records(
            files.select("feed_id", "file_id", "modified_at", "body"), types
        )
    )
    return Workflow(source, steps, root, options)
