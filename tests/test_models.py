"""Tests for the models, evaluated on a held-out day of a small synthetic city with known ground truth."""

import math
from itertools import groupby
from statistics import fmean, median

import pandas as pd
import pytest
from pyspark.sql import functions as F
from steerline.models.anomalies import score_trip_anomalies
from steerline.models.backoff import BackoffModel
from steerline.models.profiles import cluster_profiles, build_driving_profiles
from steerline.models.shapes import infer_route_shapes
from steerline.storage.folders import materialize
from tests import small_city
from tests.small_city import HELD_OUT_FROM
from tests.support import create_archive_df, assert_rows, table

FIXES = small_city.generate_ground_truth_fixes()
HELD_OUT = [fix for fix in FIXES if fix.record["captured_at"] >= HELD_OUT_FROM]


def collect_dicts(df) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_by_record_id(rows: list[dict], column: str) -> dict:
    values = {row["record_id"]: row[column] for row in rows}
    assert len(values) == len(rows)
    return values


@pytest.fixture(scope="module")
def positions(spark):
    return materialize(
        create_archive_df(
            spark, "bus_positions", small_city.build_dirty_records(FIXES)
        ).coalesce(2)
    )


def relative_absolute_error(actual: dict, predicted: dict) -> float:
    baseline = median(actual.values())
    return fmean(abs(actual[k] - predicted[k]) for k in actual) / fmean(
        abs(v - baseline) for v in actual.values()
    )


def test_backoff_shrinks_toward_parent_mean_and_handles_unseen_groups(spark, tmp_path):
    schema = "area string, spot string, label double"
    train_df = table(
        spark,
        schema,
        [("a", "x", 10.0), ("a", "x", 20.0), ("b", None, 60.0), ("b", "y", None)],
    )
    model = BackoffModel(
        spark, str(tmp_path), [["area"], ["area", "spot"]], smoothing=1, default=7
    )
    test_df = table(
        spark,
        "area string, spot string",
        [("a", "x"), ("a", "new"), ("b", None), (None, None)],
    )
    assert_rows(
        model.fit(train_df, F.col("label")).predict(test_df, "estimate"),
        [("a", "x", 50 / 3), ("a", "new", 20.0), ("b", None, 52.5), (None, None, 30.0)],
    )
    default_predictions_df = model.fit(train_df.limit(0), F.col("label")).predict(
        test_df, "estimate"
    )
    assert {row.estimate for row in default_predictions_df.collect()} == {7.0}


def test_trips_and_routes_with_insufficient_data_report_reason(spark):
    start_ms = int(HELD_OUT_FROM.timestamp() * 1000)
    records = [
        {
            "record_id": 10 * n_fixes + step,
            "codigo": f"bus {n_fixes}",
            "linha": "A",
            "sentido": "ida",
            "latitude": 1.0,
        }
        | {"longitude": 1 + step / 500, "id_migracao_trajeto": float(n_fixes)}
        | {"captured_at": HELD_OUT_FROM, "datahora": start_ms + 60_000 * step}
        for n_fixes in (1, 9)
        for step in range(n_fixes)
    ]
    df = create_archive_df(spark, "bus_positions", records)
    expected = [(1, None, "too few fixes", 1), (9, None, "too few trips", 2)]
    assert_rows(
        score_trip_anomalies(df).select("n_fixes", "score", "reason", "line_rank"),
        expected,
    )
    routes_df = (
        infer_route_shapes(df)
        .select("id_migracao_trajeto", "status", F.col("spacing_m") > 225)
        .distinct()
    )
    assert_rows(routes_df, [(1.0, "no usable trip", None), (9.0, "coarse", True)])


def test_similar_profiles_cluster_together_regardless_of_partitioning(spark):
    typical_speeds = [0.0, 15.0, 40.0, 55.0, 150.0]
    records = [
        {
            "codigo": f"{cluster}-{vehicle}",
            "captured_at": HELD_OUT_FROM,
            "velocidade": speed,
        }
        for cluster, typical_speed in enumerate(typical_speeds)
        for vehicle in range(6)
        for speed in [typical_speed] * 20
        + [30.0] * (vehicle // 2)
        + [None, math.nan, -1.0, 255.0]
    ]
    sparse_records = [
        {"codigo": "rare", "captured_at": HELD_OUT_FROM, "velocidade": 5.0}
    ] * 9
    positions_df = create_archive_df(spark, "bus_positions", records + sparse_records)
    clustered_df = cluster_profiles(build_driving_profiles(positions_df))
    assert_rows(
        clustered_df.select("codigo", "n_records", "cluster_no"),
        [
            (f"{cluster}-{vehicle}", 20 + vehicle // 2, cluster)
            for cluster in range(5)
            for vehicle in range(6)
        ],
    )
    assert_rows(
        cluster_profiles(build_driving_profiles(positions_df.repartition(7))),
        clustered_df,
    )
