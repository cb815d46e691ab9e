"""Point-in-time lookup of each feed's active line, with missed-record and latency metrics for line choices."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from steerline.functions.clock import HOUR, period_no, seconds_between
from steerline.operators.ordered import (
    Timeline,
    as_of_join,
    split_skewed_blocks,
    with_neighbours,
)
from steerline.schema import DEFAULT_LINE
from steerline.storage.folders import materialize


def with_arrival_time(records: DataFrame, snapshot_log: DataFrame) -> DataFrame:
    """Add ``arrived_at`` from the snapshot log, falling back to ``captured_at`` if no arrival is logged."""
    arrivals = records.join(
        snapshot_log.select("snapshot_id", "arrived_at"), "snapshot_id", "left"
    )
    return arrivals.withColumn("arrived_at", F.coalesce("arrived_at", "captured_at"))


def with_active_choice(arrivals: DataFrame, choices: DataFrame) -> DataFrame:
    """Add a ``choice`` struct (``choice_id``, ``linha``): the feed's latest choice as of ``arrived_at``, or null."""
    events = (
        choices.filter(F.col("linha").isNotNull())
        .groupBy("feed_id", F.col("chosen_at").alias("arrived_at"))
        .agg(F.max(F.struct("choice_id", "linha")).alias("choice"))
    )
    return as_of_join(
        arrivals,
        events,
        Timeline(["feed_id"], ["arrived_at"], period_no("arrived_at", HOUR)),
        "choice",
    )


def _active_line(default_line: str) -> Column:
    return F.coalesce("choice.linha", F.lit(default_line))


def filter_by_active_line(
    records: DataFrame, choices: DataFrame, default_line: str = DEFAULT_LINE
) -> DataFrame:
    """Keep records that match their feed's active line as of ``arrived_at``, and add the ``choice_id``.

    The as-of lookup runs once per distinct feed and arrival time, so the records only need an equi-join.
    """
    arrivals = materialize(
        records.select("feed_id", "arrived_at").distinct(), "moments"
    )
    arrivals = with_active_choice(arrivals, choices)
    active_lines = arrivals.select(
        "feed_id",
        "arrived_at",
        _active_line(default_line).alias("linha"),
        "choice.choice_id",
    )
    return records.join(active_lines, ["feed_id", "arrived_at", "linha"])


def count_missed_records(
    positions: DataFrame,
    snapshot_log: DataFrame,
    choices: DataFrame,
    default_line: str = DEFAULT_LINE,
) -> DataFrame:
    """Count records kept by steering and those only a replay would add, per feed and chosen or default line."""
    counts = positions.groupBy("snapshot_id", "feed_id", "captured_at", "linha").count()
    chosen_lines = choices.select(
        "feed_id", "linha", F.lit(True).alias("_chosen")
    ).distinct()
    line_counts = counts.join(chosen_lines, ["feed_id", "linha"], "left").filter(
        F.col("_chosen") | (F.col("linha") == default_line)
    )
    arrivals = materialize(
        with_arrival_time(line_counts, snapshot_log).select(
            "feed_id", "linha", "arrived_at", "count"
        ),
        "arrivals",
    )
    is_active = F.col("linha") == _active_line(default_line)
    return (
        with_active_choice(arrivals, choices)
        .groupBy("feed_id", "linha")
        .agg(
            F.sum("count").alias("n_replay"),
            F.sum(F.when(is_active, F.col("count")).otherwise(0)).alias("n_kept"),
            F.sum(F.when(~is_active, F.col("count")).otherwise(0)).alias("n_missed"),
            F.min(F.when(~is_active, F.col("arrived_at"))).alias("first_missed"),
            F.max(F.when(~is_active, F.col("arrived_at"))).alias("last_missed"),
        )
    )


def steering_wait(
    positions: DataFrame, snapshot_log: DataFrame, choices: DataFrame
) -> DataFrame:
    """Return the latency from each choice to the first snapshot containing its line while the choice is active."""
    valid_choices = (
        choices.filter(F.col("linha").isNotNull())
        .select("choice_id", "feed_id", "chosen_at")
        .distinct()
    )
    timeline = Timeline(
        ["feed_id"], ["chosen_at", "choice_id"], period_no("chosen_at", HOUR)
    )
    choice_intervals = with_neighbours(
        *split_skewed_blocks(valid_choices, timeline), "chosen_at"
    )

    snapshots = with_active_choice(
        snapshot_log.select("snapshot_id", "feed_id", "arrived_at"), choices
    )
    marker_counts = positions.groupBy("snapshot_id", "linha").agg(
        F.count("*").alias("n_markers")
    )
    first_snapshots = (
        snapshots.select("snapshot_id", "arrived_at", "choice.*")
        .join(marker_counts, ["snapshot_id", "linha"])
        .groupBy("choice_id")
        .agg(F.min(F.struct("arrived_at", "snapshot_id", "n_markers")).alias("shown"))
    )
    return choice_intervals.join(first_snapshots, "choice_id", "left").select(
        "choice_id",
        "feed_id",
        F.col("next.chosen_at").alias("replaced_at"),
        "shown.snapshot_id",
        seconds_between("chosen_at", "shown.arrived_at").alias("wait_s"),
        F.coalesce("shown.n_markers", F.lit(0)).alias("n_markers"),
    )
