"""Jobs for current vehicle positions, map markers and the underlying result files."""

from pyspark.sql import DataFrame, SparkSession

from steerline.analytics import current
from steerline.jobs.common import (
    read_position_batches,
    resolve_output_root,
    read_positions,
)
from steerline.schema import DEFAULT_LINE, MAP_FIELDS
from steerline.sources import result_files
from steerline.sources.archive import read_table, stream_table
from steerline.sources.inbox import Inbox, split_by_arrival
from steerline.streaming.current import LastPositions, LivePositions, log_and_records


def locate_line_now(
    spark: SparkSession, data_dir: str, line: str = DEFAULT_LINE
) -> DataFrame:
    """Return the current positions of a line's buses directly from the raw JSON snapshots."""
    return current.locate_line(read_table(spark, data_dir, "json_files"), line)


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all archived records from each feed's latest valid snapshot."""
    return current.get_latest_snapshot_records(
        read_positions(spark, data_dir), read_table(spark, data_dir, "snapshot_log")
    )


def marker_rows(
    spark: SparkSession, data_dir: str, line: str = DEFAULT_LINE
) -> DataFrame:
    """Return a line's map markers from each feed's latest valid snapshot."""
    return current.to_marker_rows(
        current.filter_line(latest_snapshot(spark, data_dir), line),
        "record_id",
        "feed_id",
    )


def map_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the selected line's markers from each feed's latest result file, for a map refresh."""
    return current.get_selected_line_markers(
        read_table(spark, data_dir, "result_files"),
        read_table(spark, data_dir, "line_choices"),
    )


def map_playback(
    spark: SparkSession, data_dir: str, line: str = DEFAULT_LINE
) -> DataFrame:
    """Reconstruct a line's map state as of the end of each past 15-minute interval."""
    return current.map_playback(
        read_positions(spark, data_dir),
        read_table(spark, data_dir, "snapshot_log"),
        line,
    )


def live_positions(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Maintain a table in which each feed's latest snapshot overwrites all of that feed's previous rows."""
    output_root = resolve_output_root(spark, out, "live-positions")
    log_batches = split_by_arrival(
        read_table(spark, data_dir, "snapshot_log"), "arrived_at"
    )
    log_inbox = Inbox(spark, f"{output_root}/log", log_batches[0].schema)
    job = LivePositions(spark, output_root)
    for batch in log_batches:
        log_inbox.deliver(batch)
        job.run(
            log_and_records(
                log_inbox.stream(), stream_table(spark, data_dir, "bus_positions")
            )
        )
    return job.result()


def last_position_upsert(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Upsert each vehicle's last known position into a table."""
    job = LastPositions(spark, resolve_output_root(spark, out, "last-positions"))
    return job.play_back(read_position_batches(spark, data_dir))


def result_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each feed's result files, newest first."""
    return result_files.rank_result_files(read_table(spark, data_dir, "result_files"))


def result_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all committed result files into typed records."""
    records = result_files.parse_result_records(
        result_files.filter_committed_files(read_table(spark, data_dir, "result_files"))
    )
    return records.select("file_id", "line_no", "feed_id", "batch_id", *MAP_FIELDS)


def compact_results(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Compact the committed result files into a table and return a summary by feed and hour."""
    files = read_table(spark, data_dir, "result_files")
    compacted_table = result_files.CompactedResults(
        spark, resolve_output_root(spark, out, "compact-results")
    )
    compacted_table.add(files)
    return compacted_table.report(files)
