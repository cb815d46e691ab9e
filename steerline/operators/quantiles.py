"""Exact quantiles for groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from steerline.operators.ordered import Timeline, running_totals


def exact_quantiles(
    histogram: DataFrame,
    keys: Sequence[str],
    value_col: str,
    block: Column,
    quantiles: Mapping[str, float],
    interpolate: bool = True,
) -> DataFrame:
    """Compute each quantile ``q`` per group as the value at position ``q * (n - 1)`` of its ``n`` sorted values.

    ``histogram`` must have non-null keys and one row per group and distinct value, with that value's ``count``.
    Fractional positions are linearly interpolated, or take the lower value if ``interpolate`` is false. ``block``
    buckets adjacent values so that, unlike with ``percentile``, no task holds an entire group.
    """
    group_sizes = histogram.groupBy(*keys).agg(F.sum("count").alias("n"))
    cumulative_counts = running_totals(
        histogram, Timeline(keys, [value_col], block), _upto=F.col("count")
    ).join(group_sizes, list(keys))

    def value_at(index: Column) -> Column:
        return F.min(F.when(index < F.col("_upto"), F.col(value_col)))

    def compute_quantile(q: float) -> Column:
        position = (F.col("n") - 1) * q
        lower = value_at(F.floor(position))
        upper = value_at(F.ceil(position))
        return (
            lower + (upper - lower) * (position - F.floor(position))
            if interpolate
            else lower
        )

    return cumulative_counts.groupBy(*keys, "n").agg(
        *(compute_quantile(q).alias(name) for name, q in quantiles.items())
    )
