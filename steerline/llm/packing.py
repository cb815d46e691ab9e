"""Length-bucketed batching of training sequences that minimizes padding for a given number of buckets.

Every sequence is padded to the upper bound of its length bucket. Optimal bounds are computed by dynamic programming
over the histogram of sequence lengths. Each bucket is then split into batches that fill a token budget.
"""

import math
from collections.abc import Mapping

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from steerline.llm.frames import store

_SHARD_ROWS = 100_000
_MIN_SHARD_BITS = 8


def optimal_bounds(histogram: Mapping[int, int], buckets: int) -> list[int]:
    """Return the ascending upper bounds of at most ``buckets`` buckets that minimize total padding.

    ``histogram`` maps each length to its sequence count. Ties are broken in favour of smaller bounds.
    """
    lengths = sorted(histogram)
    cumulative_counts = np.cumsum([0, *(histogram[length] for length in lengths)])
    # costs[n]: the minimum token count, including padding, for the n shortest lengths with the buckets used so far.
    costs = cumulative_counts * np.array([0, *lengths])
    bucket_starts = [np.zeros(len(cumulative_counts), int)]
    for _ in range(1, min(buckets, len(lengths))):
        prev_costs, costs = costs, costs.copy()
        bucket_starts.append(np.zeros(len(cumulative_counts), int))
        for end, length in enumerate(lengths, 1):
            split_costs = (
                prev_costs[:end]
                + (cumulative_counts[end] - cumulative_counts[:end]) * length
            )
            bucket_starts[-1][end] = split_costs.argmin()
            costs[end] = split_costs[bucket_starts[-1][end]]
    bounds, end = [], len(lengths)
    while end:
        bounds.append(lengths[end - 1])
        end = bucket_starts.pop()[end]
    return bounds[::-1]


def _split_into_sequences(docs: DataFrame, max_length: int) -> DataFrame:
    total_tokens = F.greatest(F.col("n_tokens").cast("long"), F.lit(0)) + 1
    start_offsets = F.sequence(
        F.lit(0).cast("long"), total_tokens - 1, F.lit(max_length).cast("long")
    )
    return docs.select(
        "doc_id",
        total_tokens.alias("total"),
        F.explode(start_offsets).alias("first_token"),
    ).select(
        "doc_id",
        "first_token",
        F.least(F.col("total") - F.col("first_token"), F.lit(max_length)).alias(
            "length"
        ),
    )


def _rank_within_buckets(
    sequences: DataFrame, num_sequences: int, seed: int
) -> DataFrame:
    """Assign each sequence a zero-based ``rank`` within its bucket, in pseudo-random order.

    Buckets can be heavily skewed, so each hash range is ranked separately and offset by the preceding ranges' sizes.
    """
    shard_bits = max(
        _MIN_SHARD_BITS, math.ceil(math.log2(1 + num_sequences / _SHARD_ROWS))
    )
    sharded = sequences.withColumn(
        "draw", F.xxhash64(F.lit(seed), "doc_id", "first_token", "length")
    )
    sharded = sharded.withColumn("shard", F.shiftright("draw", 64 - shard_bits))
    preceding_rows = F.sum("count").over(
        Window.partitionBy("bucket").orderBy("shard")
    ) - F.col("count")
    shard_offsets = (
        sharded.groupBy("bucket", "shard")
        .count()
        .select("bucket", "shard", preceding_rows.alias("shift"))
    )
    shard_window = Window.partitionBy("bucket", "shard").orderBy(
        "draw", "doc_id", "first_token", "length"
    )
    return sharded.join(shard_offsets, ["bucket", "shard"]).withColumn(
        "rank", F.col("shift") + F.row_number().over(shard_window) - 1
    )


def _lookup_by_bucket(values: list[int]) -> Column:
    return F.get(F.lit(values).cast("array<long>"), "bucket")


def pack_batches(
    docs: DataFrame,
    max_length: int = 2048,
    buckets: int = 16,
    token_budget: int = 65_536,
    seed: int = 0,
) -> DataFrame:
    """Pack documents (``doc_id``, ``n_tokens``) into batches, returning one row per sequence.

    Each document's tokens, plus one end-of-text token, are split into sequences of at most ``max_length`` without
    truncation. An empty document, or one with a null or negative token count, yields one sequence of length 1. A
    sequence spans ``length`` tokens starting at ``first_token``. It is padded to ``padded_length``, the upper bound of
    its ``bucket``, and occupies row ``slot`` of batch ``batch_id``. Every batch except the last in a bucket holds as
    many rows as fit in ``token_budget``. Batch ids are consecutive from 0, and the result is independent of input
    partitioning. Duplicate rows and rows with a null id are packed like any other. Empty input produces no rows.
    """
    if not 1 <= max_length <= token_budget or buckets < 1:
        raise ValueError(
            "there must be a bucket, and a sequence of max_length must fit in token_budget"
        )
    sequences = store(_split_into_sequences(docs, max_length), "sequences")
    histogram = dict(sequences.groupBy("length").count().collect())
    bounds = optimal_bounds(histogram, buckets) or [max_length]
    bucket_sizes = np.zeros(len(bounds), np.int64)
    np.add.at(
        bucket_sizes, np.searchsorted(bounds, list(histogram)), list(histogram.values())
    )
    batch_sizes = token_budget // np.array(bounds)
    batch_counts = -(-bucket_sizes // batch_sizes)

    bucket = sum((F.col("length") > bound).cast("int") for bound in bounds)
    ranked = _rank_within_buckets(
        sequences.withColumn("bucket", bucket), int(bucket_sizes.sum()), seed
    )
    batch_size = _lookup_by_bucket(batch_sizes.tolist())
    first_batch_id = _lookup_by_bucket(
        (np.cumsum(batch_counts) - batch_counts).tolist()
    )
    return ranked.select(
        "doc_id",
        "first_token",
        F.col("length").cast("int"),
        "bucket",
        _lookup_by_bucket(bounds).cast("int").alias("padded_length"),
        (first_batch_id + F.call_function("div", F.col("rank"), batch_size)).alias(
            "batch_id"
        ),
        (F.col("rank") % batch_size).cast("int").alias("slot"),
    )
