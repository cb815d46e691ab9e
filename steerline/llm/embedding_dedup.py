"""Near-duplicate detection for embeddings using random-hyperplane locality-sensitive hashing (LSH).

A vector's signature has one sign bit for each of a few hundred random hyperplanes, and each hash table uses a subset
of those bits as its bucket key. Only signatures are shuffled into buckets. A pair becomes a candidate in the first
table where it collides, provided its Hamming distance is small, and only then are its vectors joined in to compute
exact cosine similarity. Pairs are never shuffled: each task emits only a link count per vector and one edge to the
root of its local connected component.
"""

import math
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from steerline.llm.batches import list_array, ship_to_executors
from steerline.llm.frames import store, materialize_result
from steerline.llm.vectors import (
    normalize_rows,
    apply_by_dimension,
    rescale_rows,
    rowwise_dot,
    filter_valid_vectors,
)
from steerline.operators.graph import connected_components
from steerline.operators.python_tasks import map_sorted_groups

_BUCKET_ROWS = 256
_BITS = range(4, 31)
_ROUNDING_TOLERANCE = 1e-12
_BUCKET_KEYS = ["dimensions", "table", "key"]
_TILE_KEYS = [*_BUCKET_KEYS, "low_block", "high_block"]
_TILE_ORDER = ["block", "vec_id"]
_ENTRY_SCHEMA = "dimensions int, table int, key int, low_block long, high_block long, block long, vec_id long"
_LINK_SCHEMA = "representative long, links long, root long"
# Fraction of the false-negative budget allocated to the Hamming distance prefilter.
_SCREEN_SHARE = 0.1


@dataclass
class Hashing:
    """An LSH scheme with ``tables`` hash tables, each keyed by ``bits`` of the ``planes`` signature bits.

    ``most_apart`` is the maximum Hamming distance between the signatures of a candidate pair.
    """

    bits: int
    tables: int
    planes: int
    most_apart: int
    seed: int = 0

    @classmethod
    def sized(
        cls, num_vectors: int, threshold: float, miss_rate: float, seed: int = 0
    ) -> "Hashing":
        """Choose enough bits for small buckets and enough tables to meet ``miss_rate`` for pairs at ``threshold``."""
        bits = min(
            max(math.ceil(math.log2(1 + num_vectors / _BUCKET_ROWS)), _BITS[0]),
            _BITS[-1],
        )
        planes = 64 * max(4, math.ceil(bits / 3))
        mismatch_prob = math.acos(threshold) / math.pi
        distance_pmf = [
            math.comb(planes, n)
            * mismatch_prob**n
            * (1 - mismatch_prob) ** (planes - n)
            for n in range(planes + 1)
        ]
        max_distance = next(
            n
            for n in range(planes + 1)
            if sum(distance_pmf[n + 1 :]) <= _SCREEN_SHARE * miss_rate
        )
        collision_probs = np.array(
            [
                math.comb(planes - n, bits) / math.comb(planes, bits)
                for n in range(planes + 1)
            ]
        )
        collision_probs[max_distance + 1 :] = 0
        tables = bisect_left(
            range(1 << 20),
            True,
            1,
            key=lambda count: distance_pmf @ (1 - collision_probs) ** count
            <= miss_rate,
        )
        return cls(bits, tables, planes, max_distance, seed)

    def __post_init__(self):
        """Sample ``choices``, the hyperplane indices that form each table's bucket key."""
        rng = np.random.default_rng([self.seed, 1])
        plane_mask = np.zeros((self.tables, self.planes), bool)
        self.choices = np.array(
            [
                rng.choice(self.planes, self.bits, replace=False)
                for _ in range(self.tables)
            ]
        )
        np.put_along_axis(plane_mask, self.choices, True, axis=1)
        self._masks = np.packbits(plane_mask, axis=1).view(np.uint64)

    def sides(self, matrix: np.ndarray) -> np.ndarray:
        """Return whether each row lies on the positive side of each hyperplane."""
        return (
            normalize_rows(matrix)
            @ np.random.default_rng(self.seed).standard_normal(
                (matrix.shape[1], self.planes)
            )
            > 0
        )

    def hashes(self, vectors: pa.Array) -> pa.StructArray:
        """Compute each vector's ``signature`` and its bucket ``keys``, one per hash table."""
        sign_bits = apply_by_dimension(vectors, self.sides)
        keys = np.column_stack(
            [
                sign_bits[:, plane_indices] @ (1 << np.arange(self.bits))
                for plane_indices in self.choices
            ]
        )
        signatures = pa.array(map(bytes, np.packbits(sign_bits, axis=1)), pa.binary())
        key_lists = list_array(
            keys.ravel().astype(np.int32), np.full(len(vectors), self.tables)
        )
        return pa.StructArray.from_arrays(
            [signatures, key_lists], ["signature", "keys"]
        )

    def candidates(
        self, signatures: np.ndarray, left: slice, right: slice, table: int
    ) -> tuple[np.ndarray, ...]:
        """Return the row index pairs within the Hamming distance limit that did not collide in an earlier table."""
        signs = np.unpackbits(signatures, axis=1).astype(np.float32) * 2 - 1
        a, b = np.nonzero(
            signs[left] @ signs[right].T >= self.planes - 2 * self.most_apart
        )
        a, b = a + left.start, b + right.start
        a, b, words = a[a < b], b[a < b], signatures.view(np.uint64)
        for mask in self._masks[:table]:
            if not len(a):
                break
            keys_differ = ((words[a] ^ words[b]) & mask).any(axis=1)
            a, b = a[keys_differ], b[keys_differ]
        return a, b


def _are_similar(
    matrix: np.ndarray, a: np.ndarray, b: np.ndarray, threshold: float
) -> np.ndarray:
    unit_vectors = normalize_rows(matrix)
    cosines = (unit_vectors[: a.max() + 1] @ unit_vectors[b.min() :].T)[a, b - b.min()]
    is_similar = cosines >= threshold
    # Recompute borderline pairs directly so the result does not depend on the matrix product's summation order.
    borderline = np.flatnonzero(np.abs(cosines - threshold) <= _ROUNDING_TOLERANCE)
    x = rescale_rows(matrix[a[borderline]])
    y = rescale_rows(matrix[b[borderline]])
    is_similar[borderline] = (
        rowwise_dot(x, y) / np.sqrt(rowwise_dot(x, x) * rowwise_dot(y, y)) >= threshold
    )
    return is_similar


def _find_local_roots(num_nodes: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    roots = np.arange(num_nodes)
    while (roots[a] != roots[b]).any():
        np.minimum.at(
            roots, np.maximum(roots[a], roots[b]), np.minimum(roots[a], roots[b])
        )
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _iter_tile_candidates(
    rows: pd.DataFrame, begins: np.ndarray, hashing: Hashing
) -> Iterator[tuple]:
    """Yield each tile's row slice and candidate pairs. A tile compares a block with itself or another in its bucket."""
    tables = rows["table"].to_numpy()
    blocks = rows["block"].to_numpy()
    signatures = np.frombuffer(b"".join(rows["signature"]), np.uint8).reshape(
        len(rows), -1
    )
    is_diagonal = (rows["low_block"] == rows["high_block"]).to_numpy()
    for start, stop in pairwise([*np.flatnonzero(begins), len(rows)]):
        left_size = np.count_nonzero(blocks[start:stop] == blocks[start])
        left = slice(0, left_size)
        right = slice(0 if is_diagonal[start] else left_size, stop - start)
        a, b = hashing.candidates(signatures[start:stop], left, right, tables[start])
        if len(a):
            yield slice(start, stop), a, b


def _screen_tiles(
    rows: pd.DataFrame, begins: np.ndarray, hashing: Hashing
) -> pd.DataFrame:
    """Return the entries that belong to at least one candidate pair in their tile."""
    has_candidate = np.zeros(len(rows), bool)
    for tile, a, b in _iter_tile_candidates(rows, begins, hashing):
        has_candidate[tile][a] = has_candidate[tile][b] = True
    return rows.loc[has_candidate, [*_TILE_KEYS, *_TILE_ORDER]]


def _compare_tiles(
    rows: pd.DataFrame, begins: np.ndarray, hashing: Hashing, threshold: float
) -> pd.DataFrame:
    ids, copies, vectors = (
        rows[name].to_numpy() for name in ("vec_id", "copies", "embedding")
    )
    link_counts = np.zeros(len(rows), np.int64)
    roots = ids.copy()
    for tile, a, b in _iter_tile_candidates(rows, begins, hashing):
        is_similar = _are_similar(
            np.stack(vectors[tile]).astype(np.float64), a, b, threshold
        )
        a = a[is_similar]
        b = b[is_similar]
        weights = copies[tile]
        link_counts[tile] = np.bincount(a, weights[b], len(weights)) + np.bincount(
            b, weights[a], len(weights)
        )
        roots[tile] = ids[tile][_find_local_roots(len(weights), a, b)]
    return pd.DataFrame({"representative": ids, "links": link_counts, "root": roots})[
        link_counts > 0
    ]


def _assign_tiles(hashed_df: DataFrame, block_rows: int) -> DataFrame:
    """Assign each signature to a bucket per table, salting skewed buckets into blocks with one tile per block pair."""
    entries_df = hashed_df.select(
        "vec_id", "dimensions", "signature", F.posexplode("keys").alias("table", "key")
    )
    block_counts_df = entries_df.groupBy(*_BUCKET_KEYS).agg(
        F.ceil(F.count("*") / block_rows).alias("blocks")
    )
    entries_df = entries_df.join(
        store(block_counts_df.where(F.col("blocks") > 1), "crowded"),
        _BUCKET_KEYS,
        "left",
    ).fillna({"blocks": 1})
    block = F.pmod(F.xxhash64("vec_id"), "blocks")
    other_block = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    replicated_df = entries_df.withColumn("block", block).withColumn(
        "other", other_block
    )
    tile_columns = {
        "low_block": F.least("block", "other"),
        "high_block": F.greatest("block", "other"),
    }
    return replicated_df.withColumns(tile_columns).drop("other", "blocks")


def with_hashes(vectors_df: DataFrame, hashing: Hashing) -> DataFrame:
    """Add the LSH ``signature`` and ``keys`` columns to a DataFrame of valid vectors."""

    def compute_hashes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(hashing.hashes, batches)

    hash_struct = F.arrow_udf(
        ship_to_executors(compute_hashes), "struct<signature: binary, keys: array<int>>"
    )("embedding")
    return vectors_df.withColumn("hashes", hash_struct).select(
        *vectors_df.columns, "hashes.*"
    )


def find_candidate_entries(
    hashed_df: DataFrame, hashing: Hashing, block_rows: int
) -> DataFrame:
    """Find the tiles in which each ``vec_id`` has a candidate match, using only signatures."""
    return map_sorted_groups(
        _assign_tiles(hashed_df, block_rows),
        _TILE_KEYS,
        _TILE_ORDER,
        _screen_tiles,
        _ENTRY_SCHEMA,
        hashing,
    )


def _find_duplicate_groups(
    embeddings_df: DataFrame,
    threshold: float,
    miss_rate: float,
    block_rows: int,
    seed: int,
) -> DataFrame:
    vectors_df = store(filter_valid_vectors(embeddings_df), "vectors")
    distinct_df = vectors_df.groupBy("embedding", "dimensions").agg(
        F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")
    )
    hashing = Hashing.sized(vectors_df.count(), threshold, miss_rate, seed)
    hashed_df = store(with_hashes(distinct_df, hashing), "hashed")
    candidates_df = store(
        find_candidate_entries(hashed_df, hashing, block_rows), "candidates"
    )
    candidate_vectors_df = candidates_df.join(
        hashed_df.select("vec_id", "copies", "signature", "embedding").hint("merge"),
        "vec_id",
    )
    matches_df = map_sorted_groups(
        candidate_vectors_df,
        _TILE_KEYS,
        _TILE_ORDER,
        _compare_tiles,
        _LINK_SCHEMA,
        hashing,
        threshold,
    )
    matches_df = store(matches_df, "links")

    link_counts_df = matches_df.groupBy("representative").agg(
        F.sum("links").alias("links")
    )
    components_df = connected_components(
        matches_df.select(F.col("representative").alias("a"), F.col("root").alias("b"))
    )
    members_df = vectors_df.join(
        hashed_df.select(
            "embedding", F.col("vec_id").alias("representative"), "copies"
        ),
        "embedding",
    )
    linked_df = members_df.join(link_counts_df, "representative", "left")
    linked_df = linked_df.join(
        components_df.toDF("representative", "component"), "representative", "left"
    )
    all_ids_df = (
        embeddings_df.select(F.col("vec_id").cast("long").alias("vec_id"))
        .dropna()
        .distinct()
    )
    return all_ids_df.join(linked_df, "vec_id", "left").select(
        "vec_id",
        (
            F.coalesce("links", F.lit(0)) + F.coalesce(F.col("copies") - 1, F.lit(0))
        ).alias("n_links"),
        F.coalesce("component", "representative", "vec_id").alias("component_id"),
    )


def find_near_duplicate_vectors(
    embeddings_df: DataFrame,
    threshold: float = 0.9,
    miss_rate: float = 1e-4,
    block_rows: int = 1024,
    seed: int = 0,
) -> DataFrame:
    """Group near-duplicate embeddings, returning ``n_links``, ``component_id`` and ``kept`` for each ``vec_id``.

    ``n_links`` counts the other vectors with cosine similarity of at least ``threshold``. ``component_id`` is the
    smallest ID in the connected component, and ``kept`` flags the vector with that ID. Pairs below the threshold are
    never linked. Pairs exactly at the threshold are missed with probability ``miss_rate`` regardless of input size,
    and more similar pairs far less often. Identical vectors are always linked. Each task compares at most about
    ``2 * block_rows`` vectors at a time.

    Null, empty, zero and non-finite vectors are never linked, nor are vectors of different dimensions. Rows with a
    null ID are dropped, and rows sharing an ID are deduplicated to the smallest valid vector. Empty input returns
    no rows.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    if not 0 < miss_rate < 1:
        raise ValueError("the miss rate must be between 0 and 1")
    groups_df = materialize_result(
        embeddings_df.sparkSession,
        "groups",
        lambda: _find_duplicate_groups(
            embeddings_df, threshold, miss_rate, block_rows, seed
        ),
    )
    return groups_df.withColumn("kept", F.col("vec_id") == F.col("component_id"))
