"""Run chains over the archive in batch: backfills, edit previews and samples for testing SQL."""

from collections.abc import Mapping, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from steerline.functions.checks import captured_between
from steerline.functions.clock import utc_day
from steerline.operators.picking import top_n_per_group
from steerline.plans.steps import Step, StepValidationError, ParamValue, run_chain
from steerline.storage.tables import VersionedTable


class DailyOutput:
    """A chain's output, partitioned by the UTC day on which its input was captured."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = VersionedTable(spark, path, ["day"])

    def backfill(
        self,
        positions: DataFrame,
        steps: Sequence[Step | str],
        params: Mapping[str, ParamValue] | None = None,
        date_range: tuple[date, date] | None = None,
    ) -> None:
        """Rerun a chain for an inclusive date range, or all days by default, and overwrite only those partitions.

        The first step's input has a ``day`` column, which the chain must preserve. A day without
        output ends up empty; partitions outside the range are not touched.
        """
        partitions = None
        if date_range:
            start, end = date_range
            if end < start:
                raise ValueError(f"the last day, {end}, is before the first, {start}")
            partitions = [
                start + timedelta(offset) for offset in range((end - start).days + 1)
            ]
            positions = positions.filter(captured_between(start, end))
        output = run_chain(
            positions.withColumn("day", utc_day("captured_at")), steps, params
        )
        if "day" not in output.columns:
            raise StepValidationError(len(steps), "its output has no column named day")
        self.table.replace(output, partitions)

    def read(self) -> DataFrame:
        """Read the stored output."""
        return self.table.read()


def preview_edit(
    source: DataFrame, old_steps: Sequence[Step | str], new_steps: Sequence[Step | str]
) -> DataFrame:
    """Diff the outputs of two versions of a chain over all of ``source``, without writing anything.

    Returns one row per distinct output row whose counts ``n_old`` and ``n_new`` differ.
    """
    old_df = run_chain(source, old_steps)
    new_df = run_chain(source, new_steps)
    if old_df.dtypes != new_df.dtypes:
        raise StepValidationError(
            len(new_steps),
            "the two versions give different columns, so every row would change",
        )
    is_new = F.col("_is_new")
    tagged = old_df.withColumn("_is_new", F.lit(False)).unionByName(
        new_df.withColumn("_is_new", F.lit(True))
    )
    counts = tagged.groupBy(*old_df.columns).agg(
        F.count_if(~is_new).alias("n_old"), F.count_if(is_new).alias("n_new")
    )
    return counts.filter(F.col("n_old") != F.col("n_new"))


def sample_lines(
    positions: DataFrame, sample_size: int = 50, seed: int = 0
) -> DataFrame:
    """Draw a stratified random sample of up to ``sample_size`` records per line, with their sampling ``weight``.

    Records are ranked by a seeded hash of their id, so the sample does not depend on row order or
    partitioning.
    """
    order = [F.xxhash64(F.lit(seed), "record_id"), "record_id"]
    sampled = top_n_per_group(positions, ["linha"], order, sample_size, "_place").drop(
        "_place"
    )
    line_counts = positions.groupBy(F.col("linha").alias("_line")).agg(
        F.count("*").alias("line_records")
    )
    return (
        sampled.join(line_counts, F.col("linha").eqNullSafe(F.col("_line")))
        .withColumn(
            "weight",
            F.col("line_records") / F.least("line_records", F.lit(sample_size)),
        )
        .drop("_line")
    )
