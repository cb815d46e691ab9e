"""Feed health and data quality: outages, latency, invalid records and frozen vehicles."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from steerline.analytics.current import filter_successful_snapshots
from steerline.analytics.fixes import MAX_GAP_S
from steerline.functions import checks
from steerline.functions.clock import (
    HOUR,
    MICROS,
    MINUTE,
    micros_between,
    period_no,
    period_start,
    seconds_between,
    utc_day,
)
from steerline.operators.ordered import (
    Timeline,
    as_of_join,
    split_skewed_blocks,
    with_neighbours,
)
from steerline.operators.picking import first_per_group
from steerline.operators.runs import RunRule, count_rows
from steerline.storage.tables import VersionedTable


def _capture_timeline(key: str, *tie_breakers: str) -> Timeline:
    return Timeline(
        [key], ["captured_at", *tie_breakers], period_no("captured_at", HOUR)
    )


def validation_errors() -> Column:
    """Return a record's comma-separated validation errors, or an empty string if it is valid."""

    def fails(check: Column) -> Column:
        return ~F.coalesce(check, F.lit(False))

    error_conditions = {
        "no_vehicle": fails(F.trim("codigo") != ""),
        "no_line": fails(F.trim("linha") != ""),
        "bad_direction": fails(checks.has_valid_direction()),
        "bad_position": fails(checks.has_valid_position()),
        "bad_speed": fails(checks.has_valid_speed()),
        "no_time": F.col("datahora").isNull(),
        "stale": checks.is_stale(),
        "future": checks.is_future(),
    }
    return F.concat_ws(
        ",", *(F.when(condition, name) for name, condition in error_conditions.items())
    )


class ValidatedPositions:
    """Archived positions split into clean and quarantine partitions, each written in one scan with no shuffle or sort."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = VersionedTable(spark, path, ["verdict"], rebalance=False)

    def write(self, positions: DataFrame) -> None:
        """Validate every record and overwrite both partitions atomically."""
        validated = positions.withColumn("faults", validation_errors())
        is_valid = F.col("faults").eqNullSafe("")
        self.table.replace_by_parts(
            {
                "clean": validated.filter(is_valid),
                "quarantine": validated.filter(~is_valid),
            }
        )

    def clean(self) -> DataFrame:
        """Return the valid records."""
        return self.table.read(["clean"]).drop("verdict", "faults")

    def quarantine(self) -> DataFrame:
        """Return the invalid records with all original columns and their validation errors in ``faults``."""
        return self.table.read(["quarantine"]).drop("verdict")


def feed_outages(log: DataFrame, gap_threshold_s: int = 90) -> DataFrame:
    """Find over-threshold gaps between a feed's successful polls, plus errors before the first or after the last."""
    timeline = _capture_timeline("feed_id")
    successful_polls = (
        filter_successful_snapshots(log).select("feed_id", "captured_at").distinct()
    )
    gaps_after_success = with_neighbours(
        *split_skewed_blocks(successful_polls, timeline), "captured_at"
    ).select(
        "feed_id",
        F.col("captured_at").alias("last_good"),
        F.col("next.captured_at").alias("next_good"),
    )
    first_success_at = F.min(F.when(F.col("message").isNull(), F.col("captured_at")))
    leading_gaps = log.groupBy("feed_id").agg(first_success_at.alias("next_good"))
    gaps = gaps_after_success.unionByName(leading_gaps, allowMissingColumns=True)

    errors = (
        log.filter(F.col("message").isNotNull())
        .groupBy("feed_id", "captured_at", "message")
        .count()
    )
    gap_errors = as_of_join(
        errors,
        successful_polls.withColumn("since", F.col("captured_at")),
        timeline,
        "since",
    ).filter(~F.col("since").eqNullSafe(F.col("captured_at")))
    error_summaries = (
        gap_errors.groupBy(F.col("feed_id").alias("feed"), "since", "message")
        .agg(F.sum("count").alias("n"))
        .groupBy("feed", "since")
        .agg(
            F.sum("n").alias("n_errors"),
            F.min_by("message", F.struct(-F.col("n"), "message")).alias("top_message"),
        )
    )
    join_condition = (F.col("feed_id") == F.col("feed")) & F.col(
        "last_good"
    ).eqNullSafe(F.col("since"))
    gap_us = micros_between("last_good", "next_good")
    return (
        gaps.filter(gap_us.isNull() | (gap_us > gap_threshold_s * MICROS))
        .join(error_summaries, join_condition, "left")
        .filter(gap_us.isNotNull() | F.col("n_errors").isNotNull())
        .select(
            "feed_id",
            "last_good",
            "next_good",
            seconds_between("last_good", "next_good").alias("gap_s"),
            F.coalesce("n_errors", F.lit(0)).alias("n_errors"),
            "top_message",
        )
    )


def compute_feed_health(
    log: DataFrame, positions: DataFrame, late_after_s: int = 60
) -> DataFrame:
    """Compute hourly metrics per feed, including failed, empty, late and duplicate snapshots and records delivered."""
    record_counts = positions.groupBy("snapshot_id").count()
    is_success = F.col("message").isNull()
    minute = F.pmod(period_no("captured_at", MINUTE), F.lit(60)).cast("int")
    minute_bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), minute)
    return (
        log.join(record_counts, "snapshot_id", "left")
        .groupBy("feed_id", period_start("captured_at", HOUR).alias("hour_start"))
        .agg(
            F.count("*").alias("n_snapshots"),
            F.count_if(~is_success).alias("n_errors"),
            F.count_if(is_success & F.col("count").isNull()).alias("n_empty"),
            F.count_if(
                micros_between("captured_at", "arrived_at") > late_after_s * MICROS
            ).alias("n_late"),
            (F.count("*") - F.count_distinct("file_name")).alias("n_repeats"),
            F.bit_count(F.bit_or(F.when(is_success, minute_bit).otherwise(0)))
            .cast("bigint")
            .alias("good_minutes"),
            F.coalesce(F.sum("count"), F.lit(0)).alias("n_records"),
            F.max(seconds_between("captured_at", "arrived_at")).alias("max_delay_s"),
        )
    )


def snapshot_changes(log: DataFrame, positions: DataFrame) -> DataFrame:
    """Count vehicles that appeared, disappeared, moved or were stationary between consecutive successful snapshots.

    Each observation is assigned to both its own snapshot and the next, then paired by vehicle.
    """
    snapshots = filter_successful_snapshots(log).select(
        "snapshot_id", "feed_id", "captured_at"
    )
    snapshots, timeline = split_skewed_blocks(
        snapshots, _capture_timeline("feed_id", "snapshot_id")
    )
    linked_snapshots = with_neighbours(snapshots, timeline, "snapshot_id")
    records = positions.filter(checks.has_vehicle()).select(
        "snapshot_id", "codigo", "record_id", "latitude", "longitude"
    )
    observations = first_per_group(
        records, ["snapshot_id", "codigo"], "record_id"
    ).join(
        linked_snapshots.select(
            "snapshot_id", F.col("next.snapshot_id").alias("next_id")
        ),
        "snapshot_id",
    )

    def get_coordinate(from_previous: bool, coordinate: str) -> Column:
        return F.max(
            F.when(F.col("as_previous") == int(from_previous), F.col(coordinate))
        )

    pairs = (
        observations.select(
            "codigo",
            "latitude",
            "longitude",
            F.posexplode(F.array("snapshot_id", "next_id")).alias(
                "as_previous", "snapshot_id"
            ),
        )
        .filter(F.col("snapshot_id").isNotNull())
        .groupBy("snapshot_id", "codigo")
        .agg(
            (F.min("as_previous") == 0).alias("now"),
            (F.max("as_previous") == 1).alias("before"),
            (
                get_coordinate(False, "latitude").eqNullSafe(
                    get_coordinate(True, "latitude")
                )
                & get_coordinate(False, "longitude").eqNullSafe(
                    get_coordinate(True, "longitude")
                )
            ).alias("same_place"),
        )
    )
    in_current = F.col("now")
    in_previous = F.col("before")
    same_position = F.col("same_place")
    change_conditions = {
        "n_appeared": ~in_previous,
        "n_vanished": ~in_current,
        "n_moved": in_current & in_previous & ~same_position,
        "n_still": in_current & in_previous & same_position,
    }
    counts = pairs.groupBy("snapshot_id").agg(
        *(
            F.count_if(condition).alias(name)
            for name, condition in change_conditions.items()
        )
    )
    return (
        linked_snapshots.select(
            "snapshot_id", "feed_id", F.col("previous.snapshot_id").alias("previous_id")
        )
        .join(counts, "snapshot_id", "left")
        .fillna(0, list(change_conditions))
    )


def find_frozen_vehicles(
    positions: DataFrame, min_duration_s: int = MAX_GAP_S
) -> DataFrame:
    """Find runs of at least ``min_duration_s`` in which a vehicle reports the same fix time and position."""
    fix_columns = ["datahora", "latitude", "longitude"]
    records = positions.filter(checks.has_vehicle()).select(
        "codigo", "captured_at", "record_id", *fix_columns
    )
    records, timeline = split_skewed_blocks(
        records, _capture_timeline("codigo", "record_id")
    )
    rule = RunRule(
        timeline,
        fix_columns,
        continues=lambda earlier, later: F.least(
            *(earlier[name].eqNullSafe(later[name]) for name in fix_columns)
        ),
        measures={"n_records": count_rows()},
        keep=micros_between("first.captured_at", "last.captured_at")
        >= min_duration_s * MICROS,
    )
    return rule.runs(records).select(
        F.col("first.record_id").alias("first_record_id"),
        "codigo",
        F.col("first.captured_at").alias("frozen_from"),
        F.col("last.captured_at").alias("frozen_to"),
        "n_records",
        *(f"first.{name}" for name in fix_columns),
        F.col("is_latest").alias("ongoing"),
    )


def compute_fix_age_quantiles(positions: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate quantiles of fix age at capture, in seconds, per feed and day. Rank error is at most 1/accuracy."""
    age_us = (
        F.unix_micros("captured_at").cast("decimal(25,0)")
        - F.col("datahora").cast("decimal(20,0)") * 1000
    )
    quantiles = F.percentile_approx(
        age_us.cast("double") / MICROS, [0.5, 0.9, 0.99], accuracy
    )
    return (
        positions.groupBy("feed_id", utc_day("captured_at").alias("day"))
        .agg(
            F.count("datahora").alias("n_timed"),
            F.count_if(F.col("datahora").isNull()).alias("n_untimed"),
            quantiles.alias("quantiles"),
        )
        .withColumns(
            {
                name: F.col("quantiles")[index]
                for index, name in enumerate(("p50", "p90", "p99"))
            }
        )
        .drop("quantiles")
    )
