"""Approximate maximum inner product search (MIPS) using a few Gaussian random projections.

With m projections, a squared distance is scaled by a chi-square factor with m degrees of freedom. The projected
vectors are indexed in a kd-tree. A query scans leaves nearest first and verifies candidates against the original
vectors. It terminates early once any closer neighbour would most likely have been projected into the scanned range.

The top levels of the tree partition the table into cells. A query probes its home cell first, and is then routed only
to the cells that the chi-square test has not pruned.

Based on Sun, Wang, Qin, Zhang and Lin, "SRS: Solving c-Approximate Nearest Neighbor Queries in High Dimensional
Euclidean Space with a Tiny Index" (2014). Vectors are augmented with one component that gives them all the same norm,
which reduces MIPS to nearest neighbour search.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from steerline.llm.batches import list_array, lengths_to_offsets, ship_to_executors
from steerline.llm.frames import store, materialize_result
from steerline.llm.kd_tree import Boxes, Cuts, box_distances, iter_kd_leaves
from steerline.llm.vectors import (
    as_matrix,
    normalize_rows,
    apply_by_dimension,
    rowwise_dot,
    filter_valid_vectors,
)

_ROUNDING_TOLERANCE = 1e-12
_MAX_DEPTH = 14
# A matrix product is this many times faster per pair than gathering and scoring individual pairs.
_MATRIX_GAIN = 16
_CELL_KEYS = ["dimensions", "cell"]
_LEAF_SCHEMA = """
    dimensions int, cell long, shard long, leaf long, seed long, length double, low array<double>, high array<double>,
    ids binary, copy_numbers binary, vectors binary, points binary
"""


def chi_square_quantile(probability: float, degrees: int) -> float:
    """Compute the inverse CDF of the chi-square distribution with ``degrees`` degrees of freedom, by bisection."""

    def cdf(value: float) -> float:
        powers = (degrees / 2 + term for term in range(int(value) + 200))
        return sum(
            math.exp(power * math.log(value / 2) - value / 2 - math.lgamma(power + 1))
            for power in powers
        )

    low, high = 0.0, 10.0 * degrees + 100
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if cdf(middle) < probability else (low, middle)
    return high


@dataclass(frozen=True)
class _ProjectionSpace:
    """The random projections of an index. ``length`` is the largest norm among the indexed vectors."""

    seed: int
    projections: int
    length: float

    def _matrix(self, dimensions: int) -> np.ndarray:
        return np.random.default_rng([self.seed, dimensions]).standard_normal(
            (dimensions + 1, self.projections)
        )

    def points(self, vectors: np.ndarray) -> np.ndarray:
        """Scale indexed vectors, augment them to unit norm and project them."""
        scaled = vectors / self.length
        extra_component = np.sqrt(np.maximum(1 - rowwise_dot(scaled, scaled), 0))
        return np.column_stack([scaled, extra_component]) @ self._matrix(
            vectors.shape[1]
        )

    def query_points(self, vectors: np.ndarray) -> np.ndarray:
        """Normalize and project query vectors."""
        return normalize_rows(vectors) @ self._matrix(vectors.shape[1])[:-1]

    def ceilings(self, vectors: np.ndarray) -> np.ndarray:
        """Return an upper bound on each query's score."""
        return rowwise_dot(vectors, normalize_rows(vectors)) * self.length


def _pruning_radii(
    kth_scores: np.ndarray, max_scores: np.ndarray, quantile: float
) -> np.ndarray:
    """Return the squared projected distances beyond which the chi-square test expects no score above the k-th best."""
    return quantile * (2 - 2 * kth_scores / max_scores + _ROUNDING_TOLERANCE)


def _index_shard(shard: pa.Table, space: _ProjectionSpace, leaf_rows: int) -> pa.Table:
    shard = shard.sort_by("vec_id")
    ids = shard["vec_id"].to_numpy()
    vectors = as_matrix(shard["embedding"])
    points = space.points(vectors)
    shard_key = {name: shard[name][0].as_py() for name in ("cell", "shard")}
    group_ids, group_sizes = np.unique(
        vectors, axis=0, return_inverse=True, return_counts=True
    )[1:]
    duplicate_ranks = np.empty(len(ids), np.int64)
    duplicate_ranks[np.argsort(group_ids, kind="stable")] = np.arange(
        len(ids)
    ) - np.repeat(lengths_to_offsets(group_sizes)[:-1], group_sizes)
    columns = {
        "ids": ids,
        "copy_numbers": duplicate_ranks,
        "vectors": vectors,
        "points": points,
    }
    leaves = [
        shard_key
        | {"leaf": leaf, "seed": space.seed, "length": space.length}
        | {"low": points[rows].min(axis=0), "high": points[rows].max(axis=0)}
        | {name: values[rows].tobytes() for name, values in columns.items()}
        for leaf, rows in enumerate(
            iter_kd_leaves(points, np.arange(len(ids)), leaf_rows)
        )
    ]
    return pa.Table.from_pylist(leaves).add_column(
        0, "dimensions", shard["dimensions"][: len(leaves)]
    )


def _sample_projected_points(
    vectors: DataFrame, space: _ProjectionSpace, num_vectors: int, sample_rows: int
) -> np.ndarray:
    def project(embedding: pa.Array) -> pa.Array:
        return list_array(
            apply_by_dimension(embedding, space.points).ravel(),
            np.full(len(embedding), space.projections),
        )

    sample_key = F.pmod(F.xxhash64("vec_id"), F.lit(num_vectors))
    point = F.arrow_udf(ship_to_executors(project), "array<double>")("embedding")
    sampled = vectors.filter(sample_key < sample_rows).select(
        sample_key.alias("draw"), "vec_id", point.alias("point")
    )
    points = sampled.orderBy("draw", "vec_id").limit(sample_rows).toArrow()["point"]
    return points.combine_chunks().flatten().to_numpy().reshape(-1, space.projections)


def _build_leaves(
    vectors: DataFrame,
    space: _ProjectionSpace,
    cuts: Cuts,
    shard_rows: int,
    leaf_rows: int,
) -> DataFrame:
    def assign_cells(embedding: pa.Array) -> pa.Array:
        return pa.array(cuts.cells(apply_by_dimension(embedding, space.points)))

    with_cells = vectors.withColumn(
        "cell", F.arrow_udf(ship_to_executors(assign_cells), "long")("embedding")
    )
    shard_counts = store(
        with_cells.groupBy(*_CELL_KEYS).agg(
            F.ceil(F.count("*") / shard_rows).alias("shards")
        ),
        "cells",
    )
    shard = F.pmod(F.xxhash64(F.lit("shard"), "vec_id"), F.coalesce("shards", F.lit(1)))
    sharded = with_cells.join(shard_counts, _CELL_KEYS, "left").withColumn(
        "shard", shard
    )
    build_shard_index = ship_to_executors(
        lambda rows: _index_shard(rows, space, leaf_rows)
    )
    return sharded.groupBy(*_CELL_KEYS, "shard").applyInArrow(
        build_shard_index, _LEAF_SCHEMA
    )


def build_index(
    embeddings: DataFrame,
    projections: int = 8,
    shard_rows: int = 16_384,
    leaf_rows: int = 128,
    seed: int = 0,
    sample_rows: int = 16_384,
) -> DataFrame:
    """Build a kd-tree over all valid vectors and return its leaves as a table that can be saved and reused.

    The top levels are fitted on at most ``sample_rows`` projected vectors, sampled by a hash of the id, and define up
    to 16,384 cells. A cell with more than ``shard_rows`` vectors, such as one with many duplicates, is split into
    shards. Null, empty, zero and non-finite vectors are skipped, as are rows with a null id. For duplicate ids, the
    smallest valid vector in sort order is used. Empty input produces an empty index.
    """

    def build() -> DataFrame:
        vectors = store(filter_valid_vectors(embeddings), "vectors")
        norms = F.aggregate("embedding", F.lit(0.0), lambda acc, x: F.hypot(acc, x))
        num_vectors, max_norm = vectors.agg(F.count("*"), F.max(norms)).first()
        space = _ProjectionSpace(seed, projections, max_norm)
        cuts = Cuts()
        if num_vectors > shard_rows:
            sample = _sample_projected_points(vectors, space, num_vectors, sample_rows)
            cuts = Cuts.fitted(
                sample, min(math.ceil(math.log2(num_vectors / shard_rows)), _MAX_DEPTH)
            )
        return _build_leaves(vectors, space, cuts, shard_rows, leaf_rows)

    return materialize_result(embeddings.sparkSession, "index", build)


class _ShardSearch:
    """Searches one shard's kd-tree for a block of queries, each with its own leaf order and early termination."""

    def __init__(
        self,
        queries: pa.Table,
        leaves: pa.Table,
        space: _ProjectionSpace,
        k: int,
        quantile: float,
    ):
        self.leaves = leaves.sort_by("leaf").to_pylist()
        self.k = k
        self.stretch = quantile
        self.ids = queries["vec_id"].to_numpy()
        self.vectors = as_matrix(queries["embedding"])
        self.points, self.ceilings = space.query_points(self.vectors), space.ceilings(
            self.vectors
        )
        self.kth = queries["kth"].to_numpy().copy()
        self.best = (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))

    def _verify(
        self, leaf: dict, query_indices: np.ndarray, radii: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        # Among identical vectors, only the first k, plus one in case the query is among them, can be in the top k.
        ids, is_eligible = (
            np.frombuffer(leaf["ids"], np.int64),
            np.frombuffer(leaf["copy_numbers"], np.int64) <= self.k,
        )
        vectors, points = (
            np.frombuffer(leaf[name]).reshape(len(ids), -1)[is_eligible]
            for name in ("vectors", "points")
        )
        ids, query_points = ids[is_eligible], self.points[query_indices]
        distances = (
            (query_points**2).sum(axis=1)[:, None]
            + (points**2).sum(axis=1)
            - 2 * query_points @ points.T
        )
        min_scores = (
            self.kth[query_indices] - _ROUNDING_TOLERANCE * self.ceilings[query_indices]
        )
        is_candidate = (distances <= radii[query_indices, None]) & (
            self.ids[query_indices, None] != ids
        )
        if np.count_nonzero(is_candidate) * _MATRIX_GAIN > is_candidate.size:
            is_candidate &= (
                self.vectors[query_indices] @ vectors.T >= min_scores[:, None]
            )
        else:
            rows, columns = np.nonzero(is_candidate)
            products = np.einsum(
                "ij,ij->i", self.vectors[query_indices[rows]], vectors[columns]
            )
            is_candidate[rows, columns] = products >= min_scores[rows]
        rows, columns = np.nonzero(is_candidate)
        return (
            query_indices[rows],
            ids[columns],
            rowwise_dot(self.vectors[query_indices[rows]], vectors[columns]),
        )

    def _keep_best(self, candidates: list[tuple[np.ndarray, ...]]) -> None:
        query_indices, ids, scores = map(np.concatenate, zip(self.best, *candidates))
        order = np.lexsort((ids, -scores, query_indices))
        ranks = np.arange(len(order)) - np.searchsorted(
            query_indices[order], query_indices[order]
        )
        top_k_rows = order[ranks < self.k]
        kth_rows = order[ranks == self.k - 1]
        self.best, self.kth[query_indices[kth_rows]] = (
            query_indices[top_k_rows],
            ids[top_k_rows],
            scores[top_k_rows],
        ), scores[kth_rows]

    def run(self) -> pa.Table:
        """Scan leaves nearest first in rounds of doubling size, checking for early termination between rounds."""
        distances = np.array(
            [
                box_distances(self.points, leaf["low"], leaf["high"])
                for leaf in self.leaves
            ]
        )
        leaf_ranks = distances.argsort(axis=0, kind="stable").argsort(axis=0) + 1
        for start_rank in 2 ** np.arange(len(self.leaves).bit_length()):
            radii = _pruning_radii(self.kth, self.ceilings, self.stretch)
            should_scan = (
                (start_rank <= leaf_ranks)
                & (leaf_ranks < 2 * start_rank)
                & (distances <= radii)
            )
            if not should_scan.any():
                break
            leaf_queries = zip(self.leaves, map(np.flatnonzero, should_scan))
            self._keep_best(
                [
                    self._verify(leaf, query_indices, radii)
                    for leaf, query_indices in leaf_queries
                    if len(query_indices)
                ]
            )
        query_indices, ids, scores = self.best
        return pa.table(
            {"query_id": self.ids[query_indices], "vec_id": ids, "score": scores}
        )


class IndexSearcher:
    """Routes queries to the cells of a non-empty index. Only the cells' bounding boxes are collected to the driver."""

    def __init__(
        self,
        index: DataFrame,
        k: int = 20,
        confidence: float = 0.99,
        block_rows: int = 1024,
    ):
        self.index = index
        self.k = k
        self.block_rows = block_rows
        self.space = _ProjectionSpace(
            *index.select("seed", F.size("low"), "length").first()
        )
        self.stretch, axes = chi_square_quantile(
            confidence, self.space.projections
        ), range(self.space.projections)
        low = F.array(*(F.min(F.col("low")[axis]) for axis in axes))
        high = F.array(*(F.max(F.col("high")[axis]) for axis in axes))
        cells = (
            index.groupBy("cell").agg(low.alias("low"), high.alias("high")).toArrow()
        )
        self.boxes = Boxes.around(
            cells["cell"].to_numpy(), as_matrix(cells["low"]), as_matrix(cells["high"])
        )

    def first_visits(self, queries: DataFrame) -> DataFrame:
        """Return the valid queries, each with a ``cells`` array containing only its home cell."""
        space, boxes = self.space, self.boxes

        def find_home_cells(embedding: pa.Array) -> pa.Array:
            return pa.array(
                boxes.homes(apply_by_dimension(embedding, space.query_points))
            )

        cells = F.array(
            F.arrow_udf(ship_to_executors(find_home_cells), "long")("embedding")
        )
        return store(
            filter_valid_vectors(queries).withColumns(
                {"cells": cells, "kth": F.lit(-math.inf)}
            ),
            "visits",
        )

    def further_visits(self, probes: DataFrame, results: DataFrame) -> DataFrame:
        """Return each query with its current ``kth`` score and the unprobed ``cells`` within its pruning radius."""
        space = self.space
        boxes = self.boxes
        quantile = self.stretch

        def find_cells_in_radius(embedding: pa.Array, kth_scores: pa.Array) -> pa.Array:
            radii = _pruning_radii(
                kth_scores.to_numpy(),
                apply_by_dimension(embedding, space.ceilings),
                quantile,
            )
            return list_array(
                *boxes.within(apply_by_dimension(embedding, space.query_points), radii)
            )

        scores = results.filter(F.col("rank") == self.k).select(
            F.col("query_id").alias("vec_id"), "score"
        )
        scored_probes = (
            probes.join(scores, "vec_id", "left")
            .withColumn("kth", F.coalesce("score", "kth"))
            .drop("score")
        )
        cells_in_radius = F.arrow_udf(
            ship_to_executors(find_cells_in_radius), "array<long>"
        )("embedding", "kth")
        return store(
            scored_probes.withColumn("cells", F.array_except(cells_in_radius, "cells")),
            "visits",
        )

    def visit(self, probes: DataFrame) -> DataFrame:
        """Search every shard of each query's cells. A shard is replicated once per block of queries routed to it."""
        space = self.space
        k = self.k
        quantile = self.stretch

        def search_shard(block: pa.Table, shard: pa.Table) -> pa.Table:
            if len(block) and len(shard):
                return _ShardSearch(block, shard, space, k, quantile).run()
            return pa.table(
                {
                    "query_id": np.empty(0, np.int64),
                    "vec_id": np.empty(0, np.int64),
                    "score": np.empty(0),
                }
            )

        cell_queries = probes.withColumn("cell", F.explode("cells")).drop("cells")
        block_counts = cell_queries.groupBy(*_CELL_KEYS).agg(
            F.ceil(F.count("*") / self.block_rows).alias("blocks")
        )
        block_counts = store(
            block_counts.join(
                self.index.groupBy(*_CELL_KEYS).agg(F.max("shard").alias("last")),
                _CELL_KEYS,
            ),
            "demand",
        )
        block = F.pmod(F.xxhash64(F.lit("block"), "vec_id"), "blocks")
        zero = F.lit(0).cast("long")
        routed_queries = cell_queries.join(block_counts, _CELL_KEYS).withColumn(
            "block", block
        )
        routed_queries = routed_queries.withColumn(
            "shard", F.explode(F.sequence(zero, "last"))
        )
        leaves = self.index.join(
            block_counts.drop("last").toDF(*_CELL_KEYS, "copies"), _CELL_KEYS
        )
        leaves = leaves.withColumn(
            "block", F.explode(F.sequence(zero, F.col("copies") - 1))
        )
        tile_keys = (*_CELL_KEYS, "shard", "block")
        tiles = routed_queries.groupBy(*tile_keys).cogroup(leaves.groupBy(*tile_keys))
        return tiles.applyInArrow(
            ship_to_executors(search_shard), "query_id long, vec_id long, score double"
        )

    def best(self, candidates: DataFrame) -> DataFrame:
        """Return each query's top k candidates by score, with their ``rank``."""
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        )
        return candidates.select(
            "query_id", rank.alias("rank"), "vec_id", "score"
        ).filter(F.col("rank") <= self.k)


def search(
    index: DataFrame,
    queries: DataFrame,
    k: int = 20,
    confidence: float = 0.99,
    block_rows: int = 1024,
) -> DataFrame:
    """Find each query's top ``k`` vectors by inner product, as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Scores are exact in double precision, and ties go to the smaller id. Each true neighbour is found with a probability
    of at least ``confidence``. A query never matches its own id or vectors of a different dimension, and returns all
    candidates if there are fewer than ``k``. Queries are validated as in :func:`build_index`, so invalid ones return
    no rows. A task processes about ``block_rows`` queries against one shard at a time. If the vectors have no
    structure, no cell is pruned and every query probes all cells. An empty index or query table produces no rows.
    """
    if index.isEmpty():
        return index.sparkSession.createDataFrame(
            [], "query_id long, rank int, vec_id long, score double"
        )
    searcher = IndexSearcher(index, k, confidence, block_rows)
    initial_probes = searcher.first_visits(queries)
    initial_results = store(searcher.best(searcher.visit(initial_probes)), "nearby")
    return searcher.best(
        initial_results.drop("rank").unionByName(
            searcher.visit(searcher.further_visits(initial_probes, initial_results))
        )
    )
