"""Skew-resistant window operations that avoid sending all rows for a key to one task.

``Window.partitionBy(vehicle)`` sends a vehicle's whole history to one task, which stalls the job
when a placeholder code or a large feed accounts for a third of the rows. These operators split each
key's rows into consecutive blocks, such as hours, and process each block separately. Only one or two
rows per block go through a per-key window to propagate results across block boundaries.

Running totals, forward fills and as-of joins read their input twice; materialize it first if it is expensive.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from steerline.storage.folders import materialize

BLOCK_COLUMN = "_block"
_CARRY_COLUMN = "_carried"
_ROW_COLUMN = "_row"

# Blocks up to this size are cheap to sort, regardless of their share of the rows.
_SMALL_BLOCK_ROWS = 20_000


@dataclass(frozen=True)
class Timeline:
    """Partition keys, sort order and block expression for a window operation.

    ``order`` must have no ties within a key, and ``block`` must be non-decreasing in that order.
    """

    keys: Sequence[str]
    order: Sequence[str]
    block: Column


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def split_skewed_blocks(
    rows: DataFrame, timeline: Timeline
) -> tuple[DataFrame, Timeline]:
    """Switch to range-partitioned blocks if any large block exceeds the average shuffle partition size.

    Use this when block size is unbounded because any number of rows may share a timestamp.
    Range bounds are sampled, so the result is materialized to keep the blocks stable across retries.
    """
    block_sizes = rows.groupBy(
        *timeline.keys, timeline.block.alias(BLOCK_COLUMN)
    ).count()
    max_block_rows, total_rows = block_sizes.agg(F.max("count"), F.sum("count")).first()
    n_partitions = get_shuffle_partitions(rows)
    if not total_rows or max_block_rows <= max(
        _SMALL_BLOCK_ROWS, total_rows / n_partitions
    ):
        return rows, timeline
    repartitioned = rows.repartitionByRange(
        4 * n_partitions, *timeline.keys, *timeline.order
    )
    repartitioned = materialize(
        repartitioned.withColumn(BLOCK_COLUMN, F.spark_partition_id()), "ranges"
    )
    return repartitioned, replace(timeline, block=F.col(BLOCK_COLUMN))


def with_neighbours(rows: DataFrame, timeline: Timeline, *columns: str) -> DataFrame:
    """Add ``previous`` and ``next`` structs containing ``columns`` from the adjacent rows.

    ``previous`` is null for a key's first row, and ``next`` is null for its last.
    """
    block_window = Window.partitionBy(*timeline.keys, BLOCK_COLUMN).orderBy(
        *timeline.order
    )
    key_window = Window.partitionBy(*timeline.keys).orderBy(*timeline.order)
    block_rows = rows.withColumns(
        {BLOCK_COLUMN: timeline.block, _ROW_COLUMN: F.struct(*columns)}
    ).withColumns(
        {
            "previous": F.lag(_ROW_COLUMN).over(block_window),
            "next": F.lead(_ROW_COLUMN).over(block_window),
        }
    )
    is_boundary = F.col("previous").isNull() | F.col("next").isNull()
    boundary_rows = block_rows.filter(is_boundary).withColumns(
        {
            "previous": F.coalesce("previous", F.lag(_ROW_COLUMN).over(key_window)),
            "next": F.coalesce("next", F.lead(_ROW_COLUMN).over(key_window)),
        }
    )
    return (
        block_rows.filter(~is_boundary)
        .unionByName(boundary_rows)
        .drop(BLOCK_COLUMN, _ROW_COLUMN)
    )


def _with_running_aggregate(
    rows: DataFrame,
    timeline: Timeline,
    values: Mapping[str, Column],
    per_block: Callable[[str], Column],
    running: Callable[[str], Column],
) -> DataFrame:
    """Compute a running aggregate, seeding each block with a leading row that aggregates all preceding blocks."""
    block_keys = [*timeline.keys, BLOCK_COLUMN]
    block_rows = rows.withColumns({BLOCK_COLUMN: timeline.block, **values})
    preceding_window = (
        Window.partitionBy(*timeline.keys)
        .orderBy(BLOCK_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry_rows = (
        block_rows.groupBy(*block_keys)
        .agg(*(per_block(name).alias(name) for name in values))
        .withColumns(
            {
                _CARRY_COLUMN: F.lit(True),
                **{name: running(name).over(preceding_window) for name in values},
            }
        )
    )
    running_window = (
        Window.partitionBy(*block_keys)
        .orderBy(F.col(_CARRY_COLUMN).asc_nulls_last(), *timeline.order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        block_rows.unionByName(carry_rows, allowMissingColumns=True)
        .withColumns({name: running(name).over(running_window) for name in values})
        .filter(F.col(_CARRY_COLUMN).isNull())
        .drop(BLOCK_COLUMN, _CARRY_COLUMN)
    )


def running_totals(rows: DataFrame, timeline: Timeline, **amounts: Column) -> DataFrame:
    """Add the cumulative sum of each amount per key, including the current row.

    Sum ``lit(1)`` to get row numbers.
    """
    widened_amounts = {
        name: amount + F.lit(0).cast("bigint") for name, amount in amounts.items()
    }
    return _with_running_aggregate(rows, timeline, widened_amounts, F.sum, F.sum)


def carry_forward(rows: DataFrame, timeline: Timeline, **values: Column) -> DataFrame:
    """Forward-fill each of ``values`` per key with its last non-null value at or before the current row."""
    return _with_running_aggregate(
        rows,
        timeline,
        values,
        per_block=lambda name: F.max_by(
            name, F.when(F.col(name).isNotNull(), F.struct(*timeline.order))
        ),
        running=lambda name: F.last(name, ignorenulls=True),
    )


def as_of_join(
    rows: DataFrame, events: DataFrame, timeline: Timeline, value_col: str
) -> DataFrame:
    """Add ``value_col`` from the key's latest event at or before each row, or null if there is none.

    Both sides must have the timeline's key and order columns, and events must have one value per key and
    timestamp. The sides are unioned and scanned once, so this costs a sort rather than a range join.
    A skewed block is split across tasks, even if all its rows share one timestamp.
    """
    events = events.select(
        *timeline.keys, *timeline.order, value_col, F.lit(False).alias("_asks")
    )
    combined = rows.withColumn("_asks", F.lit(True)).unionByName(
        events, allowMissingColumns=True
    )
    combined = combined.withColumn("_tie", F.xxhash64(*rows.columns))
    combined_timeline = replace(timeline, order=[*timeline.order, "_asks", "_tie"])
    filled = carry_forward(
        *split_skewed_blocks(combined, combined_timeline),
        **{value_col: F.col(value_col)},
    )
    return filled.filter("_asks").drop("_asks", "_tie")
