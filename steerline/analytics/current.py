"""Map queries: vehicle positions for one line from each feed's latest snapshot."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from steerline.functions.clock import QUARTER_HOUR, period_no
from steerline.functions.text import marker_label
from steerline.operators.picking import first_per_group, top_n_per_group
from steerline.plans.steps import with_fix_time
from steerline.schema import DEFAULT_LINE, MAP_FIELDS
from steerline.sources import json_snapshots, result_files
from steerline.storage.folders import materialize

# Number of recent files to parse per feed before falling back to a full history scan for a usable one.
_RECENT_FILES = 8


def filter_line(records: DataFrame, line: str = DEFAULT_LINE) -> DataFrame:
    """Filter records to the given line. Matching is case- and whitespace-sensitive, and null never matches."""
    return records.filter(F.col("linha") == line)


def project_positions(records: DataFrame, *extra_columns: str) -> DataFrame:
    """Select ``extra_columns`` followed by the map fields. Duplicate rows are preserved."""
    return records.select(*extra_columns, *MAP_FIELDS)


def to_marker_rows(records: DataFrame, *extra_columns: str) -> DataFrame:
    """Select ``extra_columns``, a marker label and coordinates for each record."""
    return records.select(
        *extra_columns, marker_label().alias("label"), "latitude", "longitude"
    )


def filter_successful_snapshots(log: DataFrame) -> DataFrame:
    """Return logged snapshots with no error message, including empty snapshots."""
    return log.filter(F.col("message").isNull())


def get_latest_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return each feed's latest snapshot by capture time, breaking ties by latest delivery."""
    metadata = snapshots.select("feed_id", "snapshot_id", "captured_at")
    return first_per_group(
        metadata, ["feed_id"], F.desc("captured_at"), F.desc("snapshot_id")
    )


def get_latest_snapshot_records(positions: DataFrame, log: DataFrame) -> DataFrame:
    """Return the records of each feed's latest successful snapshot. Missing vehicles are not carried forward."""
    latest_ids = materialize(
        get_latest_snapshots(filter_successful_snapshots(log)).select("snapshot_id"),
        "newest",
    )
    return positions.join(latest_ids, "snapshot_id", "left_semi")


def _latest_first_order() -> list[Column]:
    return [F.desc("file_name"), F.asc("modified_at"), F.asc("file_id")]


def _get_latest_usable_files(files: DataFrame) -> DataFrame:
    usable_files = json_snapshots.skip_error_snapshots(
        json_snapshots.parse_documents(files)
    )
    return first_per_group(
        usable_files.drop("body", "well_formed", "message"),
        ["feed_id"],
        *_latest_first_order()
    )


def parse_latest_snapshots(files: DataFrame) -> DataFrame:
    """Parse each feed's latest JSON snapshot that contains an array of records.

    Error responses and malformed documents fall back to the previous snapshot. Older files are only
    parsed for feeds whose recent files are all unusable.
    """
    timestamped_files = files.filter(json_snapshots.has_timestamped_name())
    metadata = timestamped_files.select(
        "feed_id", "file_name", "modified_at", "file_id"
    )
    recent = materialize(
        top_n_per_group(
            metadata, ["feed_id"], _latest_first_order(), _RECENT_FILES, "place"
        ),
        "recent",
    )
    latest = materialize(
        _get_latest_usable_files(
            timestamped_files.join(recent.select("file_id"), "file_id", "left_semi")
        ),
        "current",
    )
    fallback_feeds = (
        recent.filter(F.col("place") == _RECENT_FILES)
        .select("feed_id")
        .join(latest, "feed_id", "left_anti")
    )
    if fallback_feeds.isEmpty():
        return latest
    return latest.unionByName(
        _get_latest_usable_files(
            timestamped_files.join(
                materialize(fallback_feeds, "feeds"), "feed_id", "left_semi"
            )
        )
    )


def locate_line(files: DataFrame, line: str = DEFAULT_LINE) -> DataFrame:
    """Return the current positions of a line's buses from raw JSON snapshots.

    The snapshot is selected before filtering by line, so a line that is no longer reported yields no stale rows.
    """
    records = with_fix_time(
        filter_line(json_snapshots.explode_records(parse_latest_snapshots(files)), line)
    )
    columns = [
        "feed_id",
        "record_no",
        "file_name",
        "codigo",
        "latitude",
        "longitude",
        "datahora",
    ]
    return records.select(*columns, marker_label().alias("label"))


def _get_latest_result_records(results: DataFrame) -> DataFrame:
    return result_files.parse_result_records(
        result_files.get_latest_result_files(results).select(
            "feed_id", "file_id", "body"
        )
    )


def get_line_markers(results: DataFrame, line: str = DEFAULT_LINE) -> DataFrame:
    """Return a line's markers from all the given result files."""
    return to_marker_rows(
        filter_line(
            result_files.parse_result_records(results.select("feed_id", "body")), line
        ),
        "feed_id",
    )


def get_latest_markers(results: DataFrame, line: str = DEFAULT_LINE) -> DataFrame:
    """Return a line's markers from each feed's latest result file, with no fallback to older files."""
    return get_line_markers(result_files.get_latest_result_files(results), line)


def get_selected_line_markers(
    results: DataFrame, selections: DataFrame, default_line: str = DEFAULT_LINE
) -> DataFrame:
    """Return markers from each feed's latest result file for its most recently selected line.

    Right after the selection changes, the latest file still contains the previous line and yields no markers.
    """
    valid_selections = selections.filter(F.col("linha").isNotNull())
    latest_selections = first_per_group(
        valid_selections, ["feed_id"], F.desc("chosen_at"), F.desc("choice_id")
    )
    selected_records = (
        _get_latest_result_records(results)
        .join(
            latest_selections.select("feed_id", F.col("linha").alias("picked")),
            "feed_id",
            "left",
        )
        .filter(F.col("linha") == F.coalesce("picked", F.lit(default_line)))
    )
    return to_marker_rows(selected_records, "feed_id", "file_id")


def map_playback(
    positions: DataFrame,
    log: DataFrame,
    line: str = DEFAULT_LINE,
    interval_s: int = QUARTER_HOUR,
) -> DataFrame:
    """Return a line's map positions as of the end of each interval in which a feed delivered a successful snapshot.

    Each frame uses the latest snapshot received by then, so late-arriving data never rewinds the
    map. The window runs over one row per feed and interval rather than over individual snapshots.
    """
    frame_at = F.timestamp_seconds(
        (period_no("arrived_at", interval_s) + 1) * interval_s
    )
    cumulative_window = (
        Window.partitionBy("feed_id")
        .orderBy("frame_at")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    frames = (
        filter_successful_snapshots(log)
        .groupBy("feed_id", frame_at.alias("frame_at"))
        .agg(F.max(F.struct("captured_at", "snapshot_id")).alias("newest"))
        .select(
            "feed_id",
            "frame_at",
            F.max("newest").over(cumulative_window)["snapshot_id"].alias("snapshot_id"),
        )
    )
    records = filter_line(positions, line).drop("feed_id")
    return frames.join(records, "snapshot_id").select(
        "frame_at",
        "record_id",
        "feed_id",
        "snapshot_id",
        "codigo",
        "latitude",
        "longitude",
    )
