"""Per-group selection of the top N rows or the most frequent value."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``rank_col``.

    Spark applies a rank limit in every map task before the shuffle, so a hot key sends only
    ``n`` rows per task to its reducer.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)


def first_per_group(
    df: DataFrame, keys: Sequence[str], *order_by: Column | str
) -> DataFrame:
    """Return the first row of each group in the given order."""
    return top_n_per_group(df, keys, order_by, 1, "_place").drop("_place")


def mode_per_group(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Return each group's most frequent non-null value, breaking ties by the smallest value.

    Values are counted with a shuffle because ``mode`` would hold all of a group's values in one buffer.
    """
    counts = df.filter(F.col(column).isNotNull()).groupBy(*keys, column).count()
    return counts.groupBy(*keys).agg(
        F.min_by(column, F.struct(-F.col("count"), column)).alias(column)
    )
