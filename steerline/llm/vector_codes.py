"""Product quantization that compresses vectors to a few bytes each, with codebooks trained by ball k-means.

A centroid (codebook entry) and its assigned subvectors form a ball. A subvector can only move to a neighbour, a
centroid within twice the ball's radius. Subvectors within half the distance to the nearest neighbour are in the
stable region and skip the search. Outside that region, each neighbour starts a ring at half its distance, and a
subvector in the k-th ring is compared with the k nearest neighbours. All arithmetic uses integers, so results match
standard k-means exactly, including tie-breaking.

Based on Xia et al., "Ball k-Means: Fast Adaptive Clustering With No Bounds" (2022).
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from steerline.llm.batches import list_array, ship_to_executors, utf8_bytes
from steerline.llm.frames import IterationCheckpointer, with_derived_columns

# Number of consecutive rings processed in one matrix multiplication.
_RINGS_PER_CHUNK = 32
_INT64_MAX = np.iinfo(np.int64).max


def _squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (
        np.square(points).sum(axis=1)[:, None]
        - 2 * points @ centres.T
        + np.square(centres).sum(axis=1)
    )


def find_ring_candidates(
    distances: np.ndarray, cluster_id: int, centroid_dists: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a cluster's neighbours, nearest first, and for each point how many could beat or tie its centroid.

    The count is 0 in the stable region. ``distances`` and ``centroid_dists`` are the squared distances from the
    cluster's centroid to its points and to all centroids, respectively.
    """
    neighbours = np.flatnonzero(
        (centroid_dists <= 4 * distances.max())
        & (np.arange(len(centroid_dists)) != cluster_id)
    )
    neighbours = neighbours[np.argsort(centroid_dists[neighbours], kind="stable")]
    return neighbours, np.searchsorted(
        centroid_dists[neighbours], 4 * distances, "right"
    )


def reassign(
    points: np.ndarray, centres: np.ndarray, before: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's nearest centroid and squared distance, given the previous assignments in ``before``.

    Ties go to the lowest centroid index.
    """
    nearest = before.astype(np.int64)
    min_dists = np.square(points - centres[before]).sum(axis=1)
    centroid_dists = _squared_distances(centres, centres)
    sort_order = np.argsort(before, kind="stable")
    cluster_ids, cluster_starts = np.unique(before[sort_order], return_index=True)
    for cluster_id, members in zip(
        cluster_ids, np.split(sort_order, cluster_starts[1:])
    ):
        neighbours, rings = find_ring_candidates(
            min_dists[members], cluster_id, centroid_dists[cluster_id]
        )
        for start in range(0, len(neighbours), _RINGS_PER_CHUNK):
            members = members[rings > start]
            rings = rings[rings > start]
            ranks = start + np.argsort(neighbours[start : start + _RINGS_PER_CHUNK])
            distances = _squared_distances(points[members], centres[neighbours[ranks]])
            distances[ranks >= rings[:, None]] = _INT64_MAX
            candidate = neighbours[ranks[distances.argmin(axis=1)]]
            dist = distances.min(axis=1)
            is_better = (dist < min_dists[members]) | (
                (dist == min_dists[members]) & (candidate < nearest[members])
            )
            nearest[members[is_better]], min_dists[members[is_better]] = (
                candidate[is_better],
                dist[is_better],
            )
    return nearest, min_dists


def _assign_to_centroids(
    points: np.ndarray, centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the nearest centroid and squared distance for points with no previous assignment."""
    distances = _squared_distances(points, centres)
    return distances.argmin(axis=1), distances.min(axis=1)


@dataclass(frozen=True)
class Codebooks:
    """Product quantization codebooks. A code has one byte per subvector.

    ``entries`` holds integer centroids indexed by (subspace, centroid, dimension), in units of ``1 / scale``.
    """

    entries: np.ndarray
    scale: int

    def parts_of(self, vectors: pa.Array) -> np.ndarray:
        """Split vectors into integer subvectors, indexed by (subspace, vector, dimension)."""
        num_subspaces, _, sub_dim = self.entries.shape
        limit = (
            math.isqrt(_INT64_MAX // (16 * max(num_subspaces * sub_dim, 1)))
            / self.scale
        )
        matrix = np.zeros((len(vectors), num_subspaces * sub_dim), np.int64)
        has_value = (
            np.arange(num_subspaces * sub_dim)
            < vectors.value_lengths().to_numpy()[:, None]
        )
        matrix[has_value] = np.floor(
            vectors.flatten().to_numpy().astype(np.float64).clip(-limit, limit)
            * self.scale
        )
        return np.ascontiguousarray(
            matrix.reshape(len(vectors), num_subspaces, sub_dim).swapaxes(0, 1)
        )

    def _indexes(self, codes: pa.Array) -> np.ndarray:
        return utf8_bytes(codes)[0].reshape(len(codes), len(self.entries)).T

    def assigned(self, df: DataFrame, has_codes: bool) -> DataFrame:
        """Add the ``code`` and ``error`` of each row's nearest centroids, starting from its old code if ``has_codes``."""

        def encode_batch(vectors: pa.Array, *codes: pa.Array) -> pa.Array:
            assignments = map(self._indexes, codes)
            results = map(
                reassign if codes else _assign_to_centroids,
                self.parts_of(vectors),
                self.entries,
                *assignments
            )
            indexes, distances = map(np.array, zip(*results))
            packed = pa.array(
                [code.tobytes() for code in indexes.T.astype(np.uint8)], pa.binary()
            )
            return pa.StructArray.from_arrays(
                [packed, distances.sum(axis=0)], ["code", "error"]
            )

        nearest = F.arrow_udf(
            ship_to_executors(encode_batch), "code binary, error long"
        )("embedding", *["code"] * has_codes)
        return with_derived_columns(
            df,
            nearest,
            lambda result: {"code": result["code"], "error": result["error"]},
        )

    def recentred(self, encoded: DataFrame) -> "Codebooks":
        """Return codebooks with each centroid updated to the floored mean of its subvectors.

        Each task emits one partial sum per centroid, regardless of cluster size.
        """
        num_subspaces, num_centroids, sub_dim = self.entries.shape

        def aggregate_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            totals = np.zeros((num_subspaces, num_centroids, sub_dim + 1), np.int64)
            for batch in batches:
                with_counts = np.pad(
                    self.parts_of(batch["embedding"]),
                    [(0, 0), (0, 0), (0, 1)],
                    constant_values=1,
                )
                np.add.at(
                    totals,
                    (np.arange(num_subspaces)[:, None], self._indexes(batch["code"])),
                    with_counts,
                )
            flat_indexes = np.flatnonzero(totals)
            yield pa.record_batch(
                {"cell": flat_indexes, "total": totals.ravel()[flat_indexes]}
            )

        partial_sums = encoded.select("embedding", "code").mapInArrow(
            ship_to_executors(aggregate_partition), "cell long, total long"
        )
        totals = np.zeros((num_subspaces, num_centroids, sub_dim + 1), object)
        for idx, total in (
            partial_sums.groupBy("cell")
            .agg(F.sum(F.col("total").cast("decimal(28,0)")))
            .collect()
        ):
            totals.flat[idx] = int(total)
        sums, counts = totals[..., :-1], totals[..., -1:]
        return replace(
            self,
            entries=np.where(
                counts > 0, sums // np.maximum(counts, 1), self.entries
            ).astype(np.int64),
        )

    def decode(self, code: Column | str) -> Column:
        """Reconstruct the approximate vector from a non-null code."""

        def decode_batch(codes: pa.Array) -> pa.Array:
            centroids = self.entries[
                np.arange(len(self.entries)), self._indexes(codes).T
            ]
            return list_array(
                (centroids.ravel() + 0.5) / self.scale,
                np.full(len(codes), math.prod(centroids.shape[1:])),
            )

        return F.arrow_udf(ship_to_executors(decode_batch), "array<double>")(code)


class QuantizedEmbeddings(NamedTuple):
    """Encoded rows and the codebooks needed to decode them."""

    rows: DataFrame
    codebooks: Codebooks


def quantize_embeddings(
    embeddings: DataFrame,
    parts: int = 4,
    entries: int = 256,
    rounds: int = 4,
    scale: int = 1024,
) -> QuantizedEmbeddings:
    """Train codebooks on all vectors, and add each vector's binary ``code`` and squared quantization ``error``.

    Each component x is converted to the integer ``floor(scale * x)``, and each vector is split into ``parts``
    equal-length subvectors. Each codebook is initialized from up to ``entries`` vectors with the smallest IDs. Each of
    the ``rounds`` iterations assigns every subvector to its nearest centroid, with ties going to the lower index, and
    then updates the centroids of non-empty clusters. A final assignment step follows.

    Vectors that are null or contain a null or non-finite component are dropped. Shorter and empty vectors are
    zero-padded to the longest length, and all are padded to a multiple of ``parts``. Components are clipped so that
    distances cannot overflow 64 bits. Duplicate rows are counted separately; equal IDs are ordered by vector, and null
    IDs sort last. Existing ``code`` or ``error`` columns are overwritten, and other columns are carried through every
    iteration. Empty input produces no rows and empty codebooks.
    """
    if parts < 1 or not 1 <= entries <= 256:
        raise ValueError(
            "a code has at least one part, and a part from 1 to 256 entries"
        )
    valid_df = embeddings.filter(
        F.forall("embedding", lambda value: F.abs(value) < float("inf"))
    )
    sub_dim = -(-(valid_df.agg(F.max(F.size("embedding"))).first()[0] or 0) // parts)
    seeds = (
        valid_df.orderBy(F.asc_nulls_last("vec_id"), "embedding")
        .limit(entries)
        .select("embedding")
        .toArrow()
    )
    codebooks = Codebooks(np.zeros((parts, 0, sub_dim), np.int64), scale)
    codebooks = replace(
        codebooks, entries=codebooks.parts_of(seeds["embedding"].combine_chunks())
    )

    checkpointer = IterationCheckpointer(embeddings.sparkSession, "codes")
    encoded = checkpointer.store(codebooks.assigned(valid_df, has_codes=False))
    for _ in range(rounds):
        codebooks = codebooks.recentred(encoded)
        encoded = checkpointer.store(codebooks.assigned(encoded, has_codes=True))
    return QuantizedEmbeddings(encoded, codebooks)
