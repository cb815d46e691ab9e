"""Read a pipeline's output folder as the map and other downstream consumers see it.

A result file is quoted CSV with one record per LF-terminated line. Its row has a ``batch_id`` if a
micro-batch committed it; the rest are orphans from failed writes, copies and checksum files.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from steerline.functions.clock import HOUR, MICROS, floor_div, period_start, utc_day
from steerline.functions.text import split_quoted
from steerline.operators.ordered import Timeline, running_totals, split_skewed_blocks
from steerline.operators.picking import first_per_group
from steerline.schema import MAP_FIELDS
from steerline.sources.csv_snapshots import (
    count_lines,
    explode_lines,
    find_field_indices,
    fields_by_name,
    with_fields,
    with_lines,
)
from steerline.storage.folders import materialize
from steerline.storage.tables import VersionedTable

_LINE_END = "\n"


def _is_csv() -> Column:
    return F.lower("file_name").endswith(".csv")


def filter_committed_files(files: DataFrame) -> DataFrame:
    """Keep the files committed by a micro-batch."""
    return files.filter(F.col("batch_id").isNotNull())


def parse_result_records(files: DataFrame) -> DataFrame:
    """Parse result files into typed records, matching fields by header name. Truncated lines are skipped."""
    passthrough_cols = [name for name in files.columns if name != "body"]
    parsed_df = (
        with_lines(files, _LINE_END)
        .withColumn("names", split_quoted(F.col("header")))
        .withColumn("places", find_field_indices(F.col("names"), MAP_FIELDS))
    )
    lines_df = with_fields(explode_lines(parsed_df), split_quoted(F.col("line_text")))
    valid_df = lines_df.filter(F.array_size("fields") == F.array_size("names"))
    return valid_df.select(*passthrough_cols, "line_no", *fields_by_name(MAP_FIELDS))


def rank_result_files(files: DataFrame) -> DataFrame:
    """Rank each feed's CSV files by ``recency``, where 1 is the latest. Ties are broken by name, then ID."""
    listing_df = files.filter(_is_csv()).select(
        "file_id",
        "feed_id",
        "file_name",
        "modified_at",
        F.octet_length("body").cast("bigint").alias("size_bytes"),
        F.col("batch_id").isNotNull().alias("is_committed"),
        (-F.unix_micros("modified_at")).alias("_age"),
    )
    latest_first = Timeline(
        ["feed_id"], ["_age", "file_name", "file_id"], floor_div("_age", HOUR * MICROS)
    )
    ranked_df = running_totals(
        *split_skewed_blocks(listing_df, latest_first), recency=F.lit(1)
    )
    return ranked_df.select(
        "file_id",
        "feed_id",
        "recency",
        "file_name",
        "modified_at",
        "size_bytes",
        "is_committed",
    )


def get_latest_result_files(files: DataFrame) -> DataFrame:
    """Return each feed's latest CSV file, selected from metadata alone to avoid sorting file bodies."""
    listing_df = files.filter(_is_csv()).select(
        "feed_id", "modified_at", "file_name", "file_id"
    )
    latest_df = first_per_group(
        listing_df, ["feed_id"], F.desc("modified_at"), "file_name", "file_id"
    )
    return files.join(
        materialize(latest_df.select("file_id"), "newest"), "file_id", "left_semi"
    )


class CompactedResults:
    """A table that compacts many small result files into a few files per day.

    Each record is stored as its raw ``line_text`` with its file's ``header``, so nothing is lost to parsing.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = VersionedTable(spark, path, ["day"])

    def add(self, files: DataFrame) -> None:
        """Merge in the committed files that have not been compacted yet. Source files are left in place."""
        source_df = filter_committed_files(files).select(
            "feed_id",
            "file_id",
            "batch_id",
            utc_day("modified_at").alias("day"),
            "body",
        )
        new_files_df = source_df
        if self.table.exists():
            pending_ids_df = source_df.select("file_id").join(
                self.table.read(), "file_id", "left_anti"
            )
            new_files_df = source_df.join(
                materialize(pending_ids_df, "pending"), "file_id", "left_semi"
            )
        records_df = explode_lines(with_lines(new_files_df, _LINE_END))
        days = self.table.partitions_of(records_df)
        if days or not self.table.exists():
            expected_df = source_df.filter(F.col("day").isin(days)).select(
                "file_id", count_lines(_LINE_END).alias("expected")
            )
            merged_df = records_df.unionByName(self.table.read_like(records_df, days))
            self.table.replace(
                merged_df,
                days,
                check=lambda written: _check_counts(written, expected_df),
            )

    def report(self, files: DataFrame) -> DataFrame:
        """Summarize committed files and their compacted record counts per feed and hour."""
        record_counts_df = self.table.read().groupBy("file_id").count()
        return (
            filter_committed_files(files)
            .join(record_counts_df, "file_id", "left")
            .groupBy("feed_id", period_start("modified_at", HOUR).alias("hour_start"))
            .agg(
                F.count("*").alias("n_files"),
                F.count_if(F.col("count").isNull()).alias("n_empty_files"),
                F.coalesce(F.sum("count"), F.lit(0)).alias("n_records"),
                F.min("batch_id").alias("first_batch"),
                F.max("batch_id").alias("last_batch"),
            )
        )


def _check_counts(written: DataFrame, expected_df: DataFrame) -> None:
    counts_df = expected_df.join(written.groupBy("file_id").count(), "file_id", "left")
    mismatch_count = counts_df.filter(
        F.coalesce("count", F.lit(0)) != F.col("expected")
    ).count()
    if mismatch_count:
        raise RuntimeError(
            f"not published: the record counts of {mismatch_count} files differ from their sources"
        )
