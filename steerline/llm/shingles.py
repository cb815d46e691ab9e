"""Convert documents to sets of hashed word shingles and estimate shingle frequencies across a corpus."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from steerline.llm.batches import (
    lengths_to_offsets,
    releasing,
    mix_hashes,
    ship_to_executors,
    split_words,
    iter_text_slices,
)

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_NUM_STRIPES = 256
_STRIPE_SCHEMA = "stripe int, counts binary"

ScaleFunction = Callable[[np.ndarray], np.ndarray]


def compute_shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return the sorted distinct 64-bit hashes of each text's ``shingle_size``-word shingles, lowercasing only A-Z.

    A text with fewer words produces one shingle, and a text with no words produces none.
    """
    words = split_words(pc.ascii_lower(texts))
    distinct_words = words.distinct.cast(pa.binary()).to_pylist()
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct_words), np.uint64, len(distinct_words)
    )
    # Zero-pad each text so that a short one still fills a shingle.
    padded = np.zeros(len(words.codes) + shingle_size * len(texts), np.uint64)
    padded[np.arange(len(words.codes)) + shingle_size * words.owners] = word_hashes[
        words.codes
    ]
    shingle_hashes = padded.copy()
    for shift in range(1, shingle_size):
        shingle_hashes[:-shift] = (
            shingle_hashes[:-shift] * _HASH_MULTIPLIER + padded[shift:]
        )
    shingle_hashes = mix_hashes(shingle_hashes).view(np.int64)
    starts = lengths_to_offsets(words.counts + shingle_size)
    counts = np.maximum(words.counts - shingle_size + 1, words.counts > 0)
    hashes_by_text = (
        np.sort(shingle_hashes[start : start + count])
        for start, count in zip(starts.tolist(), counts.tolist())
    )
    return [
        np.delete(hashes, np.flatnonzero(hashes[1:] == hashes[:-1]))
        for hashes in hashes_by_text
    ]


def _split_into_stripes(
    counts: np.ndarray, scale: ScaleFunction = np.asarray
) -> Iterator[pa.RecordBatch]:
    """Yield the scaled counts in stripes that tasks can sum in parallel, each in the smallest integer dtype that fits."""
    for stripe_id, stripe in enumerate(counts.reshape(_NUM_STRIPES, -1)):
        if stripe.any():
            scaled = scale(stripe)
            downcast = scaled.astype(np.min_scalar_type(scaled.max()))
            yield pa.record_batch(
                [pa.array([stripe_id], pa.int32()), [downcast.tobytes()]],
                ["stripe", "counts"],
            )


def _sum_stripes(
    batches: Iterator[pa.RecordBatch], cell_bits: int, dtype: np.dtype = np.uint64
) -> np.ndarray:
    stripes = np.zeros(1 << cell_bits, dtype).reshape(_NUM_STRIPES, -1)
    for batch in batches:
        for stripe_id, counts in zip(batch["stripe"].to_pylist(), batch["counts"]):
            stripes[stripe_id] += np.frombuffer(
                counts.as_buffer(), f"u{len(counts.as_buffer()) // stripes.shape[1]}"
            )
    return stripes.ravel()


def count_hash_buckets(
    texts: DataFrame,
    hash_fn: Callable[[pa.Array], np.ndarray],
    cell_bits: int,
    scale: ScaleFunction = np.asarray,
) -> np.ndarray:
    """Count the hashes of every ``text``, bucketed by their low ``cell_bits`` bits (at least 8).

    ``scale`` must return unsigned integers and map 0 to 0. It is applied to the totals on the executors, so the driver
    only holds the histogram in the scaled dtype.
    """

    @releasing
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << cell_bits, np.int64)
        for batch in batches:
            for text_slice in iter_text_slices(batch["text"]):
                np.add.at(
                    counts, hash_fn(batch["text"][text_slice]) & (len(counts) - 1), 1
                )
        yield from _split_into_stripes(counts)

    @releasing
    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _split_into_stripes(_sum_stripes(batches, cell_bits), scale)

    stripes = (
        texts.select("text")
        .mapInArrow(ship_to_executors(count_partition), _STRIPE_SCHEMA)
        .repartition("stripe")
    )
    totals = stripes.mapInArrow(merge_counts, _STRIPE_SCHEMA).toArrow()
    return _sum_stripes(
        totals.to_batches(), cell_bits, scale(np.zeros(0, np.uint64)).dtype
    )


def _log_scale_counts(counts: np.ndarray) -> np.ndarray:
    return (np.log2(1 + counts) * 1500).astype(np.uint16)


def estimate_shingle_frequencies(
    texts: DataFrame, shingle_size: int, cell_bits: int
) -> np.ndarray:
    """Return 16-bit log-scaled document frequencies of shingles, bucketed by the low ``cell_bits`` bits of their hashes.

    Every shingle of every ``text`` is counted, and the histogram's size does not depend on the corpus.
    """
    return count_hash_buckets(
        texts,
        lambda chunk: np.concatenate(compute_shingle_sets(chunk, shingle_size)),
        cell_bits,
        _log_scale_counts,
    )
