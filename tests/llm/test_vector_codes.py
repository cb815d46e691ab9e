"""Test ball k-means quantization against brute-force k-means, which compares every subvector with every centroid."""

import hashlib
from collections import Counter

import numpy as np
import pytest

from steerline.llm import jobs, vector_codes
from tests.llm.corpus import assert_keeps_clashing_columns, embeddings, read_sample_rows
from tests.support import assert_rows, table


def reference_k_means(
    rows: list[tuple], parts: int = 4, entries: int = 256, rounds: int = 4
) -> tuple[list, np.ndarray]:
    """Return (id, code, error) for each row, plus the final codebooks. Rows must be sorted by id."""
    points = (
        np.floor(np.array([vector for _, vector in rows]) * 1024)
        .astype(int)
        .reshape(len(rows), parts, -1)
    )
    codebooks = points[:entries].swapaxes(0, 1).copy()
    for remaining_rounds in range(rounds, -1, -1):
        distances = np.square(points[:, :, None] - codebooks).sum(axis=3)
        codes = distances.argmin(axis=2)
        for subspace, cluster in (
            np.ndindex(*codebooks.shape[:2]) if remaining_rounds else ()
        ):
            if len(cluster_points := points[codes[:, subspace] == cluster, subspace]):
                codebooks[subspace, cluster] = cluster_points.sum(axis=0) // len(
                    cluster_points
                )
    errors = distances.min(axis=2).sum(axis=1).tolist()
    return [
        (row[0], bytes(code.tolist()), error)
        for row, code, error in zip(rows, codes, errors)
    ], codebooks


def expected_codes(rows: list[tuple]) -> list[tuple]:
    encoded_rows, codebooks = reference_k_means([row[:2] for row in rows])
    error_by_label = Counter()
    for (_, _, label), (_, _, error) in zip(rows, encoded_rows):
        error_by_label[label] += error
    digest = hashlib.sha256(
        ",".join(str(value) for value in codebooks.flat).encode()
    ).hexdigest()
    return [
        (vec_id, code.hex(), error, error_by_label[row[2]], digest)
        for row, (vec_id, code, error) in zip(rows, encoded_rows)
    ]


def test_job_matches_reference_k_means_on_sample(spark, archives):
    data_dir = str(archives / "sf0.01")
    rows = sorted(
        read_sample_rows(data_dir, "embeddings", "vec_id", "embedding", "label")
    )
    assert_rows(jobs.embedding_codes(spark, data_dir), expected_codes(rows))


def test_null_labels_aggregate_together_and_skewed_label_drops_no_rows(spark, tmp_path):
    vectors = np.random.default_rng(1).normal(size=(700, 4)).tolist()
    rows = [
        (vec_id, vector, [None, None, 7][vec_id % 3])
        for vec_id, vector in enumerate(vectors)
    ]
    embeddings_df = table(
        spark,
        "vec_id bigint, embedding array<double>, label int",
        [*rows, (-1, None, 7)],
    )
    embeddings_df.write.parquet(f"{tmp_path}/embeddings.parquet")
    assert_rows(jobs.embedding_codes(spark, str(tmp_path)), expected_codes(rows))


@pytest.mark.parametrize("spread", [2, 5, 1000])
def test_reassign_finds_lowest_index_nearest_centroid_from_any_cluster(spread):
    rng = np.random.default_rng(spread)
    points = rng.integers(-spread, spread, (2000, 3))
    centroids = rng.integers(-spread, spread, (100, 3))
    distances = np.square(points[:, None] - centroids).sum(axis=2)
    highest_index_nearest = 99 - distances[:, ::-1].argmin(axis=1)
    for initial_assignments in (rng.integers(0, 100, 2000), highest_index_nearest):
        assignments, min_distances = vector_codes.reassign(
            points, centroids, initial_assignments.astype(np.uint8)
        )
        assert (assignments == distances.argmin(axis=1)).all() and (
            min_distances == distances.min(axis=1)
        ).all()


def test_ring_search_skips_stable_region_and_distant_centroids():
    centroid_distances = np.square([10, 0, 4, 11, 100])
    neighbours, rings = vector_codes.find_ring_candidates(
        np.square([0, 1, 2, 4, 5]), 1, centroid_distances
    )
    assert neighbours.tolist() == [2, 0] and rings.tolist() == [0, 0, 1, 1, 2]


def test_quantization_handles_edge_cases(spark):
    grid = np.random.default_rng(3).integers(-2, 2, (60, 4)) / 1024
    valid_rows = [(0, [0.0] * 4), (1, [-1e-9, 0.0, 0.5, 0.0])]
    valid_rows += [
        (2 + i // 2, vector) for i, vector in enumerate(sorted(grid.tolist()))
    ]
    valid_rows += [valid_rows[-1], (None, [1.0] * 4)]
    invalid_rows = [
        (-1, None),
        (-2, [None] * 4),
        (-3, [float("nan")] * 9),
        (-4, [float("-inf"), 0.0]),
    ]
    input_rows = [(0, []), (1, [-1e-9, 0.0, 0.5]), *valid_rows[2:], *invalid_rows]
    encoded_df, codebooks = vector_codes.quantize_embeddings(
        embeddings(spark, input_rows), parts=2, entries=8, rounds=2
    )
    expected_rows, expected_codebooks = reference_k_means(
        valid_rows, parts=2, entries=8, rounds=2
    )
    assert_rows(encoded_df.select("vec_id", "code", "error"), expected_rows)
    assert (codebooks.entries == expected_codebooks).all()
    assert_keeps_clashing_columns(encoded_df)


def test_small_input_round_trips_and_large_values_do_not_overflow(spark):
    rows = [(1, [0.25, -0.5]), (2, [1e300, -1e300]), (3, [-1e300, 3.0])]
    encoded_df, codebooks = vector_codes.quantize_embeddings(
        embeddings(spark, rows), parts=2, rounds=1
    )
    assert_rows(
        encoded_df.select("vec_id", "code", "error"),
        [(1, b"\0\0", 0), (2, b"\1\1", 0), (3, b"\2\2", 0)],
    )
    assert encoded_df.filter("vec_id = 1").select(codebooks.decode("code")).first()[
        0
    ] == pytest.approx(rows[0][1], abs=1e-3)


def test_empty_input_returns_no_codes(spark):
    encoded_df, codebooks = vector_codes.quantize_embeddings(
        embeddings(spark, []), rounds=1
    )
    assert encoded_df.isEmpty() and codebooks.entries.size == 0
