"""Sessionization: group consecutive rows into runs such as trips, visits, sessions or periods."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from steerline.operators.ordered import BLOCK_COLUMN, Timeline
from steerline.storage.folders import materialize

PairRule = Callable[[Column, Column], Column]


@dataclass(frozen=True)
class Measure:
    """A run-level metric, defined by a per-row expression and an aggregate that merges partial values."""

    of_row: Column
    merge: Callable[[str], Column] = F.sum


def count_rows() -> Measure:
    """Return a measure that counts the rows in a run."""
    return Measure(F.lit(1).cast("bigint"))


def distinct_values(column: str) -> Measure:
    """Return a measure that collects the distinct non-null values of a low-cardinality column into an array."""
    return Measure(
        F.array_compact(F.array(column)),
        lambda name: F.array_distinct(F.flatten(F.collect_set(name))),
    )


@dataclass(frozen=True)
class RunRule:
    """Defines how rows are grouped into runs and which aggregates are computed per run.

    Each run has its keys, the structs ``first`` and ``last`` (the order columns and ``columns`` of its
    first and last rows), its ``measures``, and its ``legs``, which are sums over pairs of adjacent rows.
    ``is_latest`` flags the run that contains the last row for its key.
    ``continues`` and the leg functions take two such structs, the earlier row first.

    Runs are computed per block and then merged across blocks, see :mod:`steerline.operators.ordered`.
    """

    timeline: Timeline
    columns: Sequence[str]
    continues: PairRule
    measures: Mapping[str, Measure]
    legs: Mapping[str, PairRule] = field(default_factory=dict)
    keep: Column | None = None

    def runs(self, df: DataFrame) -> DataFrame:
        """Group rows into runs and return the runs that satisfy ``keep``."""
        return self.stitch(materialize(self.cut(df), "pieces"))

    def cut(self, df: DataFrame, num_partitions: int | None = None) -> DataFrame:
        """Compute the partial runs within each block. Those flagged ``at_edge`` may continue in another block."""
        keys = self.timeline.keys
        order = self.timeline.order
        row_runs = df.select(
            *keys,
            *order,
            self.timeline.block.alias(BLOCK_COLUMN),
            F.struct(*order, *self.columns).alias("first"),
            *(measure.of_row.alias(name) for name, measure in self.measures.items()),
        ).withColumns({"last": F.col("first"), **dict.fromkeys(self.legs, F.lit(0.0))})
        row_runs = (
            row_runs.repartition(num_partitions, *keys, BLOCK_COLUMN)
            if num_partitions
            else row_runs
        )
        partials = self._join_adjacent(
            row_runs, [*keys, BLOCK_COLUMN], order, may_join=F.lit(True)
        ).drop("is_latest")
        return (
            partials
            if self.keep is None
            else partials.filter(F.col("at_edge") | self.keep)
        )

    def stitch(self, partials: DataFrame) -> DataFrame:
        """Merge the partial runs from :meth:`cut` into complete runs. Only those at a block boundary are shuffled."""
        keys = list(self.timeline.keys)
        is_new_block = F.lag(BLOCK_COLUMN).over(
            Window.partitionBy(*keys).orderBy("first")
        ) != F.col(BLOCK_COLUMN)
        merged = self._join_adjacent(
            partials.filter("at_edge"), keys, ["first"], may_join=is_new_block
        )
        columns = [*keys, "first", "last", *self.measures, *self.legs]
        interior = partials.filter(~F.col("at_edge")).select(
            *columns, F.lit(False).alias("is_latest")
        )
        runs = interior.unionByName(merged.select(*columns, "is_latest"))
        return runs if self.keep is None else runs.filter(self.keep)

    def _join_adjacent(
        self, df: DataFrame, keys: list[str], order: Sequence[str], may_join: Column
    ) -> DataFrame:
        """Merge each partial run, which may be a single row, into the previous one where the rule allows."""
        window = Window.partitionBy(*keys).orderBy(*order)
        prev = F.col("_before")
        first = F.col("first")
        merges = F.col("_joins")
        flagged = df.withColumns(
            {
                "_before": F.lag("last").over(window),
                "_is_last": F.lead(F.lit(False), default=True).over(window),
                "_joins": may_join,
            }
        ).withColumn(
            "_joins",
            F.coalesce(
                merges & prev.isNotNull() & self.continues(prev, first), F.lit(False)
            ),
        )
        cumulative_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return (
            flagged.withColumn(
                "_run", F.sum((~merges).cast("int")).over(cumulative_window)
            )
            .groupBy(*keys, "_run")
            .agg(
                F.min("first").alias("first"),
                F.max("last").alias("last"),
                F.bool_or(prev.isNull() | F.col("_is_last")).alias("at_edge"),
                F.bool_or("_is_last").alias("is_latest"),
                *(
                    measure.merge(name).alias(name)
                    for name, measure in self.measures.items()
                ),
                *(
                    F.sum(
                        F.col(name) + F.when(merges, leg(prev, first)).otherwise(0.0)
                    ).alias(name)
                    for name, leg in self.legs.items()
                ),
            )
            .drop("_run")
        )
