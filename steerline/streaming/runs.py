"""Visits, episodes, sessions and line periods that remain correct with arbitrarily late data.

A late record can extend, merge or split runs that were already written. Each job therefore stores,
partitioned by period, its observations, the partial runs found in them (``pieces``), and each vehicle's
open run at the start of the period (``openings``). A batch recomputes its vehicles' partial runs in the
affected periods and merges them again from there on, so a late record rewrites only one vehicle's rows.
"""

from abc import abstractmethod
from collections.abc import Collection
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from steerline.analytics import fixes
from steerline.analytics.stations import deduplicate_station_fixes, join_nearby_stations
from steerline.functions import checks
from steerline.functions.clock import (
    DAY,
    HOUR,
    MICROS,
    floor_div,
    micros_between,
    period_no,
)
from steerline.operators.ordered import (
    BLOCK_COLUMN,
    Timeline,
    running_totals,
    with_neighbours,
)
from steerline.operators.picking import first_per_group
from steerline.operators.runs import Measure, RunRule, count_rows, distinct_values
from steerline.storage.folders import materialize
from steerline.storage.tables import PatchableTable, VersionedTable
from steerline.streaming.job import StreamJob

# Sentinel greater than any period number.
_NEVER = 2**62

# A batch with at most this fraction of its periods' vehicles is written as a patch; the result is the same either way.
_MAX_PATCH_RATIO = 0.5

# Spark sizes tasks by compressed bytes, only one or two per observation, so large inputs are split by row count.
_TASK_ROWS = 250_000


def _list_periods(
    table: VersionedTable, since: int = -_NEVER, before: int = _NEVER + 1
) -> list[int]:
    return [
        period for period in map(int, table.partitions()) if since <= period < before
    ]


class _RunsJob(StreamJob):
    """Incrementally maintains the runs of a rule with hourly blocks. A period is a whole number of hours."""

    # Number of preceding periods whose stored runs a new observation can change.
    looks_back = 0

    def __init__(self, spark: SparkSession, root: str, period_s: int = HOUR):
        super().__init__(spark, root)
        if period_s % HOUR:
            raise ValueError("a period must be a whole number of hours")
        self.period_s = period_s
        self.observations = VersionedTable(
            spark, f"{root}/observations", ["period"], rebalance=False
        )
        self.pieces = PatchableTable(spark, f"{root}/pieces", "period", "codigo")
        self.openings = VersionedTable(
            spark, f"{root}/openings", ["period"], rebalance=False
        )
        self.runs = PatchableTable(spark, f"{root}/runs", "period", "codigo")

    @abstractmethod
    def rule(self) -> RunRule:
        """Return the rule that defines a run."""

    @abstractmethod
    def observe(self, batch: DataFrame) -> DataFrame:
        """Extract the valid observations from a batch."""

    @abstractmethod
    def combine(self, observations: DataFrame) -> DataFrame:
        """Reduce observations to one row per position in the rule's ordering."""

    @abstractmethod
    def still_open(self, earlier_runs: DataFrame, period: int) -> DataFrame:
        """Return the earlier runs that may continue into ``period``."""

    @abstractmethod
    def finish(self, runs: DataFrame) -> DataFrame:
        """Convert runs to their stored schema, adding the ``period`` in which they end."""

    def deal(self, observations: DataFrame, num_tasks: int) -> DataFrame:
        """Optionally repartition a large input across ``num_tasks`` tasks before it is combined."""
        return observations

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        rule = self.rule()
        period_hours = self.period_s // HOUR
        observations = self.observe(batch).withColumn(
            "period", floor_div(rule.timeline.block, period_hours)
        )
        affected_periods = [
            int(period) for period in self.observations.append(observations, batch_id)
        ]
        if not affected_periods and self.runs.exists():
            return
        vehicles = self._few_vehicles(batch, affected_periods)

        def filter_vehicles(df: DataFrame) -> DataFrame:
            if vehicles is None:
                return df
            return df.join(
                vehicles.toDF("_vehicle"),
                F.col("codigo").eqNullSafe(F.col("_vehicle")),
                "left_semi",
            )

        def write_periods(
            table: PatchableTable, df: DataFrame, periods: Collection[int]
        ) -> None:
            if vehicles is None:
                table.replace(df, periods, batch_id)
            else:
                table.patch(df, vehicles, periods, batch_id)

        partial_runs = self._cut(
            filter_vehicles(self.observations.read(affected_periods))
        )
        write_periods(
            self.pieces,
            partial_runs.withColumn("period", floor_div(BLOCK_COLUMN, period_hours)),
            affected_periods,
        )
        since = min(affected_periods, default=0) - self.looks_back
        self._update_openings(since, batch_id)
        partial_runs = self.pieces.read(_list_periods(self.pieces, since)).unionByName(
            self.openings.read([since])
        )
        runs = self.finish(rule.stitch(filter_vehicles(partial_runs))).filter(
            F.col("period") >= since
        )
        write_periods(
            self.runs, runs, {*_list_periods(self.runs, since), *affected_periods}
        )

    def _cut(self, observations: DataFrame) -> DataFrame:
        num_tasks = observations.count() // _TASK_ROWS
        if num_tasks <= self.spark.sparkContext.defaultParallelism:
            return self.rule().cut(self.combine(observations))
        return self.rule().cut(
            self.combine(self.deal(observations, num_tasks)), num_tasks
        )

    def _few_vehicles(
        self, batch: DataFrame, affected_periods: list[int]
    ) -> DataFrame | None:
        """Return the vehicles to patch, or None on the first write or when rewriting the whole fleet is cheaper."""
        if not self.runs.exists():
            return None
        existing = self.pieces.read(
            _list_periods(self.pieces, min(affected_periods))
        ).select("codigo", F.lit(False).alias("is_new"))
        vehicles = existing.union(batch.select("codigo", F.lit(True)))
        counts = (
            F.approx_count_distinct(F.when(cond, F.col("codigo")))
            for cond in (F.col("is_new"), F.lit(True))
        )
        num_changed, fleet_size = vehicles.agg(*counts).first()
        return (
            materialize(batch.select("codigo").distinct(), "vehicles")
            if num_changed <= fleet_size * _MAX_PATCH_RATIO
            else None
        )

    def _update_openings(self, period: int, batch_id: int) -> None:
        """Roll the previous opening state forward to ``period``, store it, and delete those of later periods."""
        start = max(_list_periods(self.openings, before=period + 1), default=-_NEVER)
        partial_runs = self.pieces.read(_list_periods(self.pieces, start, period))
        opening_state = partial_runs.limit(0)
        if start < period and _list_periods(self.pieces, before=period):
            earlier_partial_runs = partial_runs.unionByName(
                self.openings.read_like(partial_runs, [start])
            )
            open_runs = self.still_open(
                replace(self.rule(), keep=None).stitch(earlier_partial_runs), period
            )
            previous_block = F.lit(period * self.period_s // HOUR - 1).cast("bigint")
            overrides = {
                BLOCK_COLUMN: previous_block,
                "at_edge": F.lit(True),
                "period": F.lit(period).cast("bigint"),
            }
            opening_state = open_runs.withColumns(overrides).select(
                *partial_runs.columns
            )
        self.openings.replace(
            opening_state, _list_periods(self.openings, period + 1), batch_id
        )


class _ShortGapsJob(_RunsJob):
    """Base job for rules whose gaps are shorter than a period, so a run can only continue into the next period."""

    looks_back = 1

    @abstractmethod
    def time_of(self, observation: Column) -> Column:
        """Return the timestamp of a run's ``first`` or ``last`` observation."""

    def _last_period(self) -> Column:
        return period_no(self.time_of(F.col("last")), self.period_s)

    def still_open(self, earlier_runs: DataFrame, period: int) -> DataFrame:
        return earlier_runs.filter(
            F.col("is_latest") & (self._last_period() == period - 1)
        )

    def finish(self, runs: DataFrame) -> DataFrame:
        return runs.drop("is_latest").withColumn("period", self._last_period())


class _FixRunsJob(_ShortGapsJob):
    """Base job for runs over a vehicle's fixes."""

    def time_of(self, observation: Column) -> Column:
        return F.timestamp_millis(observation["datahora"])


class StationVisits(_FixRunsJob):
    """Tracks each vehicle's station visits, including those still in progress."""

    columns = (
        "record_id",
        "captured_at",
        "codigo",
        "datahora",
        "linha",
        "latitude",
        "longitude",
    )

    def __init__(
        self, spark: SparkSession, root: str, stations: DataFrame, period_s: int = HOUR
    ):
        super().__init__(spark, root, period_s)
        self.stations = stations

    def observe(self, batch: DataFrame) -> DataFrame:
        return join_nearby_stations(batch, self.stations, "linha")

    def combine(self, observations: DataFrame) -> DataFrame:
        return deduplicate_station_fixes(observations)

    def rule(self) -> RunRule:
        return RunRule(
            fixes.vehicle_timeline(),
            ["station_id", "linha"],
            continues=lambda earlier, later: (
                earlier["station_id"].eqNullSafe(later["station_id"])
                & fixes.follows_within(earlier, later)
            ),
            measures={"n_fixes": count_rows()},
            keep=F.col("first.station_id").isNotNull(),
        )

    def result(self) -> DataFrame:
        """Return one row per visit."""
        return self.runs.read().select(
            "codigo",
            self.time_of(F.col("first")).alias("entered_at"),
            self.time_of(F.col("last")).alias("left_at"),
            "first.station_id",
            "first.linha",
            "n_fixes",
        )


class SpeedingEpisodes(_FixRunsJob):
    """Tracks runs of two or more consecutive fixes in which a vehicle exceeds the speed limit."""

    columns = ("record_id", "captured_at", "codigo", "datahora", "linha", "velocidade")

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        limit_kmh: float = 60,
        max_gap_s: int = 120,
        period_s: int = HOUR,
    ):
        super().__init__(spark, root, period_s)
        if max_gap_s > period_s:
            raise ValueError("a period must be at least as long as the longest gap")
        self.limit_kmh = limit_kmh
        self.max_gap_s = max_gap_s

    def observe(self, batch: DataFrame) -> DataFrame:
        return fixes.filter_timely_records(
            batch, checks.has_valid_speed(), "linha", "velocidade"
        )

    def combine(self, observations: DataFrame) -> DataFrame:
        return fixes.deduplicate_fixes(observations)

    def rule(self) -> RunRule:
        def is_speeding(fix: Column) -> Column:
            return fix["velocidade"] > self.limit_kmh

        return RunRule(
            fixes.vehicle_timeline(),
            ["velocidade", "linha"],
            continues=lambda earlier, later: (
                (is_speeding(earlier) == is_speeding(later))
                & fixes.follows_within(earlier, later, self.max_gap_s)
            ),
            measures={
                "n_fixes": count_rows(),
                "max_speed": Measure(F.col("velocidade"), F.max),
            },
            keep=is_speeding(F.col("first")) & (F.col("n_fixes") >= 2),
        )

    def result(self) -> DataFrame:
        """Return one row per episode."""
        return self.runs.read().select(
            "codigo",
            self.time_of(F.col("first")).alias("started_at"),
            self.time_of(F.col("last")).alias("ended_at"),
            "n_fixes",
            "max_speed",
            "first.linha",
        )


class VehicleSessions(_ShortGapsJob):
    """Sessionizes each vehicle's records across all feeds.

    Records without a vehicle also form sessions, which are excluded from the result but advance event time.
    """

    columns = ("codigo", "captured_at", "linha")

    def observe(self, batch: DataFrame) -> DataFrame:
        return batch

    def deal(self, observations: DataFrame, num_tasks: int) -> DataFrame:
        # Duplicates are rare, so partial aggregation before the shuffle would hold a whole split in memory.
        return observations.repartition(num_tasks, *self.columns)

    def combine(self, observations: DataFrame) -> DataFrame:
        return observations.groupBy(*self.columns).agg(F.count("*").alias("n"))

    def time_of(self, observation: Column) -> Column:
        return observation["captured_at"]

    def rule(self) -> RunRule:
        return RunRule(
            Timeline(
                ["codigo"], ["captured_at", "linha"], period_no("captured_at", HOUR)
            ),
            [],
            continues=lambda earlier, later: ~self._is_gap(
                earlier["captured_at"], later["captured_at"]
            ),
            measures={
                "n_records": Measure(F.col("n")),
                "lines": distinct_values("linha"),
            },
        )

    @staticmethod
    def _is_gap(earlier: Column, later: Column) -> Column:
        return micros_between(earlier, later) > fixes.MAX_GAP_S * MICROS

    def result(self) -> DataFrame:
        """Return one row per session: ``resumed`` if another follows, ``silent`` if it timed out, else ``open``."""
        sessions = self.runs.read().select(
            "codigo",
            F.col("first.captured_at").alias("started_at"),
            F.col("last.captured_at").alias("ended_at"),
            "n_records",
            F.array_size("lines").cast("bigint").alias("n_lines"),
        )
        max_event_time = sessions.agg(F.max("ended_at")).scalar()
        last_seen = sessions.groupBy("codigo").agg(F.max("ended_at").alias("last_seen"))
        state = (
            F.when(F.col("ended_at") < F.col("last_seen"), "resumed")
            .when(self._is_gap(F.col("ended_at"), max_event_time), "silent")
            .otherwise("open")
        )
        return sessions.join(last_seen, "codigo").select(
            *sessions.columns, state.alias("state")
        )


class LineHistory(_RunsJob):
    """Maintains an SCD Type 2 history of the line each vehicle served, without gaps or overlaps.

    A run ends when the next begins, however long the vehicle was absent, so each opening state includes
    every vehicle's latest run. That run stores the count of preceding runs, used to number later ones.
    """

    columns = ("record_id", "captured_at", "codigo", "linha")

    def observe(self, batch: DataFrame) -> DataFrame:
        return batch.filter(checks.has_vehicle() & checks.has_line())

    def combine(self, observations: DataFrame) -> DataFrame:
        return first_per_group(
            observations, ["codigo", "captured_at"], F.desc("record_id")
        )

    def rule(self) -> RunRule:
        return RunRule(
            Timeline(["codigo"], ["captured_at"], period_no("captured_at", HOUR)),
            ["linha"],
            continues=lambda earlier, later: earlier["linha"] == later["linha"],
            measures={
                "n_sightings": count_rows(),
                "n_before": Measure(F.lit(0).cast("bigint")),
            },
        )

    def still_open(self, earlier_runs: DataFrame, period: int) -> DataFrame:
        latest = F.max(F.struct("first", "last", "n_sightings")).alias("latest")
        n_before = (F.sum(F.col("n_before") + 1) - 1).alias("n_before")
        return (
            earlier_runs.groupBy("codigo")
            .agg(latest, n_before)
            .select("codigo", "latest.*", "n_before")
        )

    def finish(self, runs: DataFrame) -> DataFrame:
        runs = materialize(
            runs.withColumn("valid_from", F.col("first.captured_at")), "runs"
        )
        timeline = Timeline(["codigo"], ["valid_from"], period_no("valid_from", DAY))
        numbered_runs = running_totals(runs, timeline, period_no=F.col("n_before") + 1)
        return with_neighbours(numbered_runs, timeline, "valid_from").select(
            "codigo",
            F.col("period_no").cast("int"),
            "first.linha",
            "valid_from",
            F.col("next.valid_from").alias("valid_to"),
            F.col("last.captured_at").alias("last_seen"),
            "n_sightings",
            F.coalesce(
                period_no("next.valid_from", self.period_s), F.lit(_NEVER)
            ).alias("period"),
        )

    def result(self) -> DataFrame:
        """Return one row per run, numbered by ``period_no``; ``valid_to`` is null for a vehicle's current run."""
        return self.runs.read().drop("period")
