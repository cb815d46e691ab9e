"""Tests for approximate inner-product search, checked against brute force."""

from collections import defaultdict

import numpy as np
import pytest

from steerline.llm import jobs
from steerline.llm.kd_tree import Boxes, Cuts, box_distances
from steerline.llm.neighbours import (
    IndexSearcher,
    build_index,
    chi_square_quantile,
    search,
)
from tests.llm.corpus import embeddings, read_sample_rows
from tests.support import assert_rows


def compute_recall(result_df, rows: list[tuple], k: int) -> float:
    """Compute recall@k, asserting that every query has k correctly ranked results with exact scores."""
    vectors = np.array([vector for _, vector in sorted(rows)], float)
    results_by_query, hits = defaultdict(list), 0
    for row in result_df.orderBy("rank").collect():
        results_by_query[row.query_id].append(row)
    assert sorted(results_by_query) == list(range(0, len(rows), 20))
    for query_id, neighbours in results_by_query.items():
        scores = vectors @ vectors[query_id]
        assert [row.rank for row in neighbours] == list(range(1, k + 1))
        assert neighbours == sorted(
            neighbours, key=lambda row: (-row.score, row.vec_id)
        )
        assert [row.score for row in neighbours] == pytest.approx(
            [scores[row.vec_id] for row in neighbours], abs=1e-12
        )
        scores[query_id] = -np.inf
        hits += len(set(np.argsort(-scores)[:k]) & {row.vec_id for row in neighbours})
    return hits / (k * len(results_by_query))


@pytest.mark.parametrize(
    "degrees, probability, value",
    [(1, 0.95, 3.8415), (2, 0.5, 1.3863), (8, 0.99, 20.0902)],
)
def test_chi_square_quantiles_match_reference_values(degrees, probability, value):
    assert chi_square_quantile(probability, degrees) == pytest.approx(value, abs=1e-4)


def test_recall_tracks_confidence_across_shards_and_vector_norms(spark):
    rng = np.random.default_rng(0)
    clustered = rng.normal(size=(30, 24))[rng.integers(30, size=4000)] + rng.normal(
        0, 0.4, (4000, 24)
    )
    rows = list(enumerate((clustered * rng.uniform(0.5, 2, (4000, 1))).tolist()))
    vectors_df = embeddings(spark, rows)
    index = build_index(vectors_df, shard_rows=1500, leaf_rows=16)
    queries_df = vectors_df.filter("vec_id % 20 = 0")
    assert (
        compute_recall(search(index, queries_df, k=10, block_rows=64), rows, 10) >= 0.98
    )
    assert (
        compute_recall(search(index, queries_df, k=10, confidence=0.05), rows, 10) < 0.9
    )


def test_kd_tree_cells_are_balanced_and_range_search_matches_full_scan():
    rng = np.random.default_rng(1)
    points = rng.normal(size=(640, 3))
    queries = rng.normal(size=(50, 3))
    radii = rng.uniform(0, 2, 50)
    cells = Cuts.fitted(points, 5).cells(points)
    assert np.bincount(cells).tolist() == [20] * 32
    occupied = np.delete(np.arange(32), [4, 5, 31])
    low, high = (
        np.array([agg(points[cells == cell], axis=0) for cell in occupied])
        for agg in (np.min, np.max)
    )
    boxes = Boxes.around(occupied, low, high)
    indexed = np.isin(cells, occupied)
    in_range = np.column_stack(
        [box_distances(queries, *box) <= radii for box in zip(low, high)]
    )
    matches, counts = boxes.within(queries, radii)
    assert (
        matches.tolist() == occupied[np.nonzero(in_range)[1]].tolist()
        and counts.tolist() == in_range.sum(axis=1).tolist()
    )
    assert (
        np.array_equal(boxes.homes(points)[indexed], cells[indexed])
        and np.isin(boxes.homes(points), occupied).all()
    )


def test_search_on_clustered_vectors_probes_few_cells_with_high_recall(spark):
    rng = np.random.default_rng(2)
    clustered = rng.normal(size=(100, 32))[rng.integers(100, size=8000)] + rng.normal(
        0, 0.1, (8000, 32)
    )
    rows = list(
        enumerate(
            (clustered / np.linalg.norm(clustered, axis=1, keepdims=True)).tolist()
        )
    )
    vectors_df = embeddings(spark, rows)
    index = build_index(vectors_df, shard_rows=200, sample_rows=2000)
    queries_df = vectors_df.filter("vec_id % 20 = 0")
    searcher = IndexSearcher(index, k=10)
    first_probes = searcher.first_visits(queries_df)
    extra_probes = searcher.further_visits(
        first_probes, searcher.best(searcher.visit(first_probes))
    )
    assert (
        index.select("cell").distinct().count() == 64
        and extra_probes.selectExpr("avg(size(cells))").first()[0] < 12
    )
    assert compute_recall(search(index, queries_df, k=10), rows, 10) >= 0.98


def test_duplicate_vectors_are_distributed_across_shards(spark):
    index = build_index(
        embeddings(spark, [(vec_id, [1.0, 2.0]) for vec_id in range(2000)]),
        shard_rows=200,
    )
    shards_df = (
        index.selectExpr("cell", "shard", "length(ids) / 8 AS n")
        .groupBy("cell", "shard")
        .sum("n")
    )
    sizes = [size for *_, size in shards_df.collect()]
    assert sum(sizes) == 2000 and max(sizes) < 260


def test_breaks_ties_by_smallest_id_and_ignores_invalid_vectors(spark):
    duplicates = [(vec_id, [0.1, 0.7, 0.3]) for vec_id in range(100, 700)]
    invalid = [
        (1, None),
        (2, []),
        (3, [0.0] * 3),
        (4, [9.0, None, 9.0]),
        (5, [np.nan] * 3),
        (6, [np.inf] * 3),
    ]
    edge_cases = [
        (None, [9.0] * 3),
        (7, [1.0, 2.0]),
        (8, [-1.0, 0.0]),
        (8, [-1.0, 0.0]),
        (8, [5.0, 5.0]),
        (9, [3.0]),
    ]
    vectors_df = embeddings(spark, duplicates + invalid + edge_cases)
    result_df = search(
        build_index(vectors_df, shard_rows=200),
        vectors_df.filter("vec_id <= 101 OR vec_id = 650"),
        k=3,
    )
    nearest = {100: (101, 102, 103), 101: (100, 102, 103), 650: (100, 101, 102)}
    expected = [
        (query_id, rank, vec_id, 0.59)
        for query_id, ids in nearest.items()
        for rank, vec_id in enumerate(ids, 1)
    ]
    assert_rows(result_df, [*expected, (7, 1, 8, -1.0), (8, 1, 7, -1.0)])


def test_empty_index_or_queries_return_no_rows(spark):
    empty_df = embeddings(spark, [])
    one_row_df = embeddings(spark, [(1, [1.0])])
    assert (
        search(build_index(empty_df), one_row_df).isEmpty()
        and search(build_index(one_row_df), empty_df).isEmpty()
    )


def test_job_achieves_high_recall(spark, archives):
    rows = read_sample_rows(archives / "sf0.1", "embeddings", "vec_id", "embedding")
    assert (
        compute_recall(
            jobs.nearest_embeddings(spark, str(archives / "sf0.1")), rows, 20
        )
        >= 0.98
    )
