"""Line filtering for many feeds at once, driven by a table of line choices."""

import math
from bisect import bisect_right
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from steerline.analytics.steering import filter_by_active_line
from steerline.functions.clock import DAY, HOUR, MINUTE, period_no
from steerline.schema import DEFAULT_LINE, MAP_FIELDS
from steerline.sources.archive import SCHEMAS
from steerline.storage.folders import materialize
from steerline.storage.tables import AppendedTable, VersionedTable
from steerline.streaming.job import StreamJob

_STEERED_SCHEMA = (
    "record_id bigint, feed_id bigint, choice_id bigint, codigo string, linha string, "
    "latitude double, longitude double, sentido string, velocidade double, trajeto string"
)
_MATCHES_SCHEMA = "choice_id bigint, record_id bigint, captured_at timestamp, codigo string, latitude double, longitude double"


class ChoiceHistory:
    """History of users' line choices, partitioned by day.

    Each partition carries forward every feed's latest prior choice, so readers need not scan earlier partitions.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        # A running stream reads while choices are being written, so reader and writer use separate table instances.
        self._written, self._read = (
            VersionedTable(spark, path, ["day"]) for _ in range(2)
        )

    def _between(
        self, table: VersionedTable, first_day: int, last_day: float
    ) -> tuple[list[int], DataFrame]:
        stored_days = sorted(map(int, table.partitions()))
        days = [
            day
            for day in stored_days[max(bisect_right(stored_days, first_day) - 1, 0) :]
            if day <= last_day
        ]
        return days, table.read_like(
            self.spark.createDataFrame([], SCHEMAS["line_choices"]), days
        )

    def during(self, first_day: int, last_day: int) -> DataFrame:
        """Return the choices that may be active in the given range of epoch days. May contain duplicates."""
        return self._between(self._read, first_day, last_day)[1].drop("day")

    def add(self, choices: DataFrame) -> None:
        """Merge in choices, including late and duplicate ones, rewriting partitions from their earliest day onward."""
        new_choices = choices.filter(F.col("linha").isNotNull()).withColumn(
            "day", period_no("chosen_at", DAY)
        )
        if not (new_days := self._written.partitions_of(new_choices)):
            return
        days, stored_choices = self._between(self._written, min(new_days), math.inf)
        days = sorted(day for day in {*days, *new_days} if day >= min(new_days))
        all_choices = new_choices.unionByName(
            stored_choices.withColumn("day", period_no("chosen_at", DAY))
        )

        daily_latest = all_choices.groupBy("feed_id", "day").agg(
            F.max(F.struct("chosen_at", "choice_id", "linha")).alias("last")
        )
        end_day = F.lead("day", default=days[-1]).over(
            Window.partitionBy("feed_id").orderBy("day")
        )
        fill_days = F.filter(
            F.lit(days), lambda day: (day > F.col("day")) & (day <= F.col("until"))
        )
        forward_filled = daily_latest.withColumn("until", end_day).select(
            "feed_id", "last.*", F.explode(fill_days).alias("day")
        )
        self._written.replace(
            all_choices.filter(F.col("day") >= days[0])
            .unionByName(forward_filled)
            .distinct(),
            days,
        )


class SteeredFilter(StreamJob):
    """First pipeline step that filters each feed to the line that was active when a record arrived.

    ``Workflow.steer`` restarts a query per choice, which suits a single feed. This job looks up the
    choices in each batch, so any number of feeds can switch lines without a restart. Input records
    must include ``arrived_at``. ``output.stream()`` can be the source of downstream steps.
    """

    columns = ("record_id", "feed_id", "arrived_at", *MAP_FIELDS)

    def __init__(
        self, spark: SparkSession, root: str, default_line: str = DEFAULT_LINE
    ):
        super().__init__(spark, root)
        self.default_line = default_line
        self.choices = ChoiceHistory(spark, f"{root}/choices")
        self.output = AppendedTable(
            spark, f"{root}/output", StructType.fromDDL(_STEERED_SCHEMA)
        )

    def choose(self, feed_id: int, line: str, at: datetime | None = None) -> None:
        """Set a feed's active line, effective from ``at`` (default: now). The line is a literal, never parsed as SQL."""
        now = datetime.now(UTC)
        values = (
            F.unix_micros(F.lit(now)),
            F.lit(feed_id),
            F.lit(at or now),
            F.lit(line),
        )
        schema = StructType.fromDDL(SCHEMAS["line_choices"])
        typed_columns = (
            value.cast(field.dataType).alias(field.name)
            for value, field in zip(values, schema)
        )
        self.choices.add(self.spark.range(1, numPartitions=1).select(*typed_columns))

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        day = period_no("arrived_at", DAY)
        choices = self.choices.during(
            *(bound or 0 for bound in batch.agg(F.min(day), F.max(day)).first())
        )
        self.output.append(
            filter_by_active_line(batch, choices, self.default_line), batch_id
        )

    def result(self) -> DataFrame:
        """Return the filtered records with their matching ``choice_id``, which is null for the default line."""
        return self.output.read()


def union_choices_and_positions(choices: DataFrame, positions: DataFrame) -> DataFrame:
    """Union both streams, tagged by ``side``, into the input for :class:`ChoiceMatches`."""
    tagged_choices = choices.withColumns(
        {"side": F.lit("choice"), "at": F.col("chosen_at")}
    )
    tagged_records = positions.withColumns(
        {"side": F.lit("record"), "at": F.col("captured_at")}
    )
    common_columns = ("side", "feed_id", "linha", "at")
    return tagged_choices.select(*common_columns, "choice_id").unionByName(
        tagged_records.select(
            *common_columns, "record_id", "codigo", "latitude", "longitude"
        ),
        allowMissingColumns=True,
    )


class ChoiceMatches(StreamJob):
    """Joins each choice to the records of the same feed and line within ``within_s`` seconds before or after it.

    Both sides are partitioned by period, and each row is tagged with its batch ID. Each batch is joined to the
    other side's rows in the same and adjacent periods, so either side can lag by any amount.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        within_s: int = MINUTE,
        period_s: int = HOUR,
    ):
        super().__init__(spark, root)
        if within_s > period_s:
            raise ValueError(
                "a period must be at least as long as the distance of a match"
            )
        self.within_s = within_s
        self.period_s = period_s
        self.matches = AppendedTable(
            spark, f"{root}/matches", StructType.fromDDL(_MATCHES_SCHEMA)
        )
        self.seen = VersionedTable(
            spark, f"{root}/seen", ["period", "side"], rebalance=False
        )

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        tagged_batch = batch.withColumns(
            {
                "period": period_no("at", self.period_s),
                "batch": F.lit(batch_id).cast("bigint"),
            }
        )
        affected_periods = self.seen.append(tagged_batch, batch_id)
        candidates = self.seen.read(
            {
                int(period) + offset
                for period in affected_periods
                for offset in (-1, 0, 1)
            }
        )
        choices = (
            candidates.filter(F.col("side") == "choice")
            .groupBy("choice_id", "feed_id", "linha", "at")
            .agg(F.min("batch").alias("choice_batch"))
        )
        choices = materialize(choices, "choices")
        records = candidates.filter(F.col("side") == "record").drop("choice_id")
        new_record_matches = self._match(
            choices, records.filter(F.col("batch") == batch_id)
        )
        new_choice_matches = self._match(
            choices.filter(F.col("choice_batch") == batch_id),
            records.filter(F.col("batch") < batch_id),
        )
        self.matches.append(
            new_record_matches.unionByName(new_choice_matches), batch_id
        )

    def _match(self, choices: DataFrame, records: DataFrame) -> DataFrame:
        """Run a binned range join. Bins are as wide as the match interval, so each choice overlaps two."""
        tolerance = F.make_dt_interval(secs=F.lit(self.within_s))
        bin_size_s = 2 * self.within_s
        start = F.col("at") - tolerance
        end = F.col("at") + tolerance
        bins = F.sequence(period_no(start, bin_size_s), period_no(end, bin_size_s))
        binned_choices = (
            choices.withColumns({"start": start, "end": end})
            .withColumn("slot", F.explode(bins))
            .drop("at")
        )
        return (
            records.withColumn("slot", period_no("at", bin_size_s))
            .join(binned_choices, ["feed_id", "linha", "slot"])
            .filter(F.col("at").between(F.col("start"), F.col("end")))
            .withColumnRenamed("at", "captured_at")
        )

    def result(self) -> DataFrame:
        """Return all matches, plus one null-padded row for each choice that is still unmatched."""
        choices = (
            self.seen.read()
            .filter(F.col("side") == "choice")
            .select("choice_id")
            .distinct()
        )
        return choices.join(self.matches.read(), "choice_id", "left")
