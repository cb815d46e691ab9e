"""Joins for skewed data, where one join key may account for most of the rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A key outside the N most frequent accounts for less than 1/N of the rows.
_HEAVY_KEYS = 4096
_ROWS_PER_SALT = 64
_MAX_SALT_BUCKETS = 4096


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    weight_col: str,
    salt_by: Column,
    how: str = "inner",
    weights: DataFrame | None = None,
) -> DataFrame:
    """Inner or left join to a lookup with few rows per key, salting hot keys to spread them across tasks.

    ``weight_col`` holds the row count per key. It is read from ``weights``, or from ``lookup`` by default, and that
    DataFrame must have one row per key. ``salt_by`` must vary among the rows of a key. Only the list of hot keys is
    broadcast, and only their lookup rows are replicated, once per salt bucket.
    """
    keys, weights = list(keys), lookup if weights is None else weights
    hot_keys = (
        weights.filter(F.col(weight_col) > _ROWS_PER_SALT)
        .orderBy(F.desc(weight_col), *keys)
        .limit(_HEAVY_KEYS)
    )
    required_buckets = F.least(
        F.ceil(F.col(weight_col) / _ROWS_PER_SALT), F.lit(_MAX_SALT_BUCKETS)
    )
    bucket_counts = F.broadcast(
        hot_keys.select(
            F.struct(*keys).alias("_heavy"), required_buckets.alias("_shares")
        )
    )

    def add_salt(side: DataFrame, salt: Column) -> DataFrame:
        joined = side.join(bucket_counts, F.struct(*keys) == F.col("_heavy"), "left")
        return joined.withColumn("_share", salt).drop("_heavy", "_shares")

    num_buckets = F.coalesce("_shares", F.lit(1))
    salted = add_salt(df, F.pmod(F.xxhash64(salt_by), num_buckets))
    replicated = add_salt(lookup, F.explode(F.sequence(F.lit(0), num_buckets - 1)))
    return salted.join(replicated, [*keys, "_share"], how).drop("_share")


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_by: Column,
    right_by: Column,
    block_rows: int = 1024,
) -> DataFrame:
    """Inner join on keys that may be skewed on both sides, producing too many pairs for one task.

    Each side of a hot key is split into blocks of about ``block_rows`` rows by hashing ``left_by`` or ``right_by``. A
    tile combines a left block with a right block, so every pair of rows falls in exactly one tile. The limit on the
    list of hot keys tells Spark that it is small enough to broadcast. Both sides are read twice, and must share no
    column names except the join keys.
    """
    keys, sides = list(keys), ("_left", "_right")
    tagged = left.select(*keys, F.lit("_left").alias("_side")).union(
        right.select(*keys, F.lit("_right"))
    )
    counts = tagged.groupBy(*keys).agg(
        *(F.count_if(F.col("_side") == side).alias(side) for side in sides)
    )
    hot_keys = counts.filter(F.greatest(*sides) > block_rows).orderBy(
        F.greatest(*sides).desc(), *keys
    )
    required_blocks = (F.ceil(F.col(side) / block_rows).alias(side) for side in sides)
    block_counts = hot_keys.limit(_HEAVY_KEYS).select(
        F.struct(*keys).alias("_heavy"), *required_blocks
    )

    def assign_tiles(
        df: DataFrame, hash_by: Column, this_side: str, other_side: str
    ) -> DataFrame:
        joined = df.join(block_counts, F.struct(*keys) == F.col("_heavy"), "left")
        block = F.pmod(F.xxhash64(hash_by), F.greatest(this_side, F.lit(1)))
        other_block = F.explode(
            F.sequence(F.lit(0), F.greatest(other_side, F.lit(1)) - 1)
        )
        return joined.select(
            *df.columns, block.alias(this_side), other_block.alias(other_side)
        )

    # Force a sort-merge join: without a shuffle, a key's tiles would stay in the partitions that hold its rows.
    tiled_right = assign_tiles(right, right_by, *sides[::-1]).hint("merge")
    return (
        assign_tiles(left, left_by, *sides)
        .join(tiled_right, [*keys, *sides])
        .drop(*sides)
    )
