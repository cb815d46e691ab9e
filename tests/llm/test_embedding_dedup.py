"""Tests for embedding deduplication, checked against brute-force cosine similarity."""

import math

import numpy as np
import pytest

from steerline.llm import jobs, plain_sql
from steerline.llm.embedding_dedup import (
    Hashing,
    find_candidate_entries,
    find_near_duplicate_vectors,
    with_hashes,
)
from steerline.llm.vectors import filter_valid_vectors
from tests.llm.corpus import components, embeddings, run_duckdb_query
from tests.support import assert_rows


@pytest.mark.parametrize("vectors", [0, 1000, 10**6, 10**11])
def test_theoretical_miss_rate_at_threshold_meets_target_across_corpus_sizes(vectors):
    hashing = Hashing.sized(vectors, 0.9, 1e-4)
    p_flip, miss_rate = math.acos(0.9) / math.pi, 0
    for distance in range(hashing.planes + 1):
        p_distance = (
            math.comb(hashing.planes, distance)
            * p_flip**distance
            * (1 - p_flip) ** (hashing.planes - distance)
        )
        p_collision = math.prod(
            1 - distance / (hashing.planes - bit) for bit in range(hashing.bits)
        )
        miss_rate += p_distance * (
            (1 - p_collision) ** hashing.tables if distance <= hashing.most_apart else 1
        )
    assert 1e-5 < miss_rate <= 1e-4


def test_empirical_miss_rate_at_threshold_matches_target():
    hashing = Hashing.sized(10**6, 0.9, 0.02)
    num_pairs = 20_000
    bases = np.linalg.qr(np.random.default_rng(1).normal(size=(num_pairs, 128, 2)))[0]
    bit_diffs = hashing.sides(bases[:, :, 0]) != hashing.sides(
        bases @ [0.9, math.sqrt(0.19)]
    )
    detected = (~bit_diffs[:, hashing.choices].any(axis=2)).any(axis=1) & (
        bit_diffs.sum(axis=1) <= hashing.most_apart
    )
    assert 0.01 < 1 - detected.mean() < 0.025


def test_candidates_are_unique_and_include_only_near_duplicates(spark):
    rng = np.random.default_rng(2)
    hashing = Hashing.sized(10**5, 0.9, 1e-4)
    base_vectors = rng.normal(size=(1000, 64))
    vectors = np.vstack(
        [base_vectors, base_vectors[:50] + rng.normal(0, 0.1, (50, 64))]
    )
    hashed_df = with_hashes(
        filter_valid_vectors(embeddings(spark, enumerate(vectors.tolist()))), hashing
    )
    assert_rows(
        find_candidate_entries(hashed_df, hashing, 1024).select("vec_id"),
        zip([*range(50), *range(1000, 1050)]),
    )


def test_links_and_components_match_brute_force_when_dense_cluster_spans_blocks(spark):
    rng = np.random.default_rng(0)
    cluster = rng.normal(size=16) + rng.normal(0, 0.22, (300, 16))
    chain = np.outer(np.cos(np.arange(12) * 0.4), np.eye(16)[0]) + np.outer(
        np.sin(np.arange(12) * 0.4), np.eye(16)[1]
    )
    vectors = rng.permutation(
        np.vstack(
            [cluster, cluster[:40], cluster[:5] * 3, chain, rng.normal(size=(400, 16))]
        )
    )
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.9) & ~np.eye(
        len(unit_vectors), dtype=bool
    )
    groups = components(range(len(unit_vectors)), np.argwhere(adjacency).tolist())
    result_df = find_near_duplicate_vectors(
        embeddings(spark, enumerate(vectors.tolist())), miss_rate=1e-9, block_rows=64
    )
    assert_rows(
        result_df,
        [
            (node, int(adjacency[node].sum()), group, group == node)
            for node, group in groups.items()
        ],
    )


def test_handles_edge_case_vectors(spark):
    isolated = [
        (1, None),
        (2, []),
        (3, [0.0, 0.0]),
        (4, [0.0, 0.0]),
        (5, [1.0, None]),
        (6, [math.nan, 1.0]),
    ]
    isolated += [
        (7, [math.inf, 0.0]),
        (8, [1.0, 0.0, 0.0]),
        (9, [-1.0, 0.0]),
        (10, [0.599, -0.801]),
    ]
    linked = [(11, [1e200, 0.0]), (12, [1e-200, 0.0]), (12, [1e-200, 0.0]), (12, None)]
    linked += [(13, [5.0, 0.0]), (14, [3.0, 4.0])]
    result_df = find_near_duplicate_vectors(
        embeddings(spark, [*isolated, *linked, (None, [1.0, 0.0])]), 0.6, miss_rate=1e-9
    )
    counts_df = result_df.where("vec_id < 11 OR vec_id > 12").select(
        "vec_id", "n_links", "component_id"
    )
    assert_rows(
        counts_df,
        [*((node, 0, node) for node, _ in isolated), (13, 3, 11), (14, 3, 11)],
    )
    assert result_df.count() == 14
    assert find_near_duplicate_vectors(embeddings(spark, [])).isEmpty()


def test_job_matches_reference_sql(spark, archives, tmp_path):
    for name in ("documents", "pages"):
        (tmp_path / f"{name}.parquet").symlink_to(
            archives / "sf0.001" / f"{name}.parquet"
        )
    vectors_df = jobs.read_corpus_table(spark, str(archives / "sf0.001"), "embeddings")
    shifted_df = vectors_df.selectExpr(
        "vec_id + 1000",
        "transform(embedding, x -> float(x + vec_id % 9 / 100))",
        "label",
    )
    vectors_df.union(shifted_df).toPandas().to_parquet(tmp_path / "embeddings.parquet")
    expected = run_duckdb_query(tmp_path, plain_sql.NEAR_DUPLICATE_EMBEDDINGS_SQL)
    assert 0.2 < sum(not row[-1] for row in expected) / len(expected) < 0.5
    assert_rows(jobs.near_duplicate_embeddings(spark, str(tmp_path)), expected)
