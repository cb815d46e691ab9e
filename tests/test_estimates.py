"""Tests for jobs with no SQL equivalent: sketches (against exact counts), sampling, simplification and progress."""

import math
import random
from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql import functions as F
from steerline.analytics.feeds import ValidatedPositions, compute_fix_age_quantiles
from steerline.analytics.fleet import ActivitySketches
from steerline.analytics.simplify import simplify_tracks
from steerline.jobs import workflows
from steerline.plans.history import sample_lines
from steerline.sources.archive import read_table
from steerline.streaming.busy_cells import HeavyHitterCells
from tests.support import (
    create_archive_df,
    assert_matches_sql,
    assert_rows,
    collect_rows,
    table,
    utc,
)

START = utc("2025-03-10 23:00:00")
START_MS = int(START.timestamp() * 1000)


def generate_records(spark, count: int):
    """Generate records for three lines over two days; the largest line's fixes exceed a sketch's capacity."""
    row_id = F.col("id")
    return spark.range(count).select(
        row_id.alias("record_id"),
        (row_id % 2).alias("feed_id"),
        F.timestamp_millis(
            (START_MS + row_id * 7_200_000 / count).cast("bigint")
        ).alias("captured_at"),
        F.when(row_id % 50 != 0, (row_id % 997).cast("string")).alias("codigo"),
        F.when(row_id % 1000 == 1, "")
        .when(row_id % 10 == 3, "061")
        .when(row_id % 10 != 4, "61")
        .alias("linha"),
        F.when(row_id % 97 == 0, 10**18)
        .when(row_id % 13 != 0, START_MS + F.pmod(F.hash(row_id), F.lit(99_999)))
        .alias("datahora"),
    )


def test_sketches_are_accurate_in_every_scope_and_ignore_duplicates(spark, tmp_path):
    records_df = generate_records(spark, 120_000)
    base = ActivitySketches(spark, str(tmp_path / "once"))
    doubled = ActivitySketches(spark, str(tmp_path / "twice"))
    base.write(records_df)
    doubled.write(records_df.unionAll(records_df).repartition(7))
    assert_rows(
        base.estimates().drop("n_records"), doubled.estimates().drop("n_records")
    )

    day = F.when(
        F.col("captured_at") < START + timedelta(hours=1), START.date()
    ).otherwise(START.date() + timedelta(1))
    exact_df = (
        records_df.dropna(subset=["codigo", "linha"])
        .cube("linha", day.alias("day"))
        .agg(
            F.count("*"),
            F.count_distinct("codigo"),
            F.count_distinct("codigo", "datahora"),
        )
    )
    exact_counts = {row[:2]: row[2:] for row in collect_rows(exact_df)}
    estimates = collect_rows(base.estimates())
    assert len(estimates) == len(exact_counts) == 12
    for scope, line, day, n_records, *approx_counts in estimates:
        assert (
            scope
            == {(1, 1): "line_day", (1, 0): "line", (0, 1): "day", (0, 0): "all"}[
                line is not None, day is not None
            ]
        )
        assert n_records == exact_counts[line, day][0]
        assert approx_counts == pytest.approx(exact_counts[line, day][1:], rel=0.05)


def test_age_quantile_rank_error_is_within_half_a_percent(spark):
    records_df = generate_records(spark, 40_000)
    ages = {}
    for feed, captured_at, datahora in collect_rows(
        records_df.select("feed_id", "captured_at", "datahora")
    ):
        age = (
            None
            if datahora is None
            else (round(captured_at.timestamp() * 1000) - datahora) / 1000
        )
        ages.setdefault((feed, captured_at.date()), []).append(age)
    estimates = collect_rows(compute_fix_age_quantiles(records_df))
    assert len(estimates) == len(ages)
    for feed, day, n_timed, n_untimed, *quantiles in estimates:
        sorted_ages = sorted(age for age in ages[feed, day] if age is not None)
        assert (n_timed, n_untimed) == (len(sorted_ages), ages[feed, day].count(None))
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles):
            assert (
                sorted_ages[math.floor((probability - 0.005) * n_timed)]
                <= estimate
                <= sorted_ages[math.ceil((probability + 0.005) * n_timed)]
            )


def test_heavy_hitter_error_bounds_hold_with_far_more_cells_than_counters(
    spark, tmp_path
):
    rng = random.Random(0)
    cells = [int(rng.paretovariate(0.35)) % 80_000 for _ in range(30_000)] + list(
        range(20_000)
    )
    job = HeavyHitterCells(spark, str(tmp_path))
    for batch_id, start in enumerate([0, 17_000, 17_000, 34_000]):
        points = [
            ((cell + 0.5) / 1024, -0.0001) for cell in cells[start : start + 17_000]
        ] + [(0.0, 0.0), (None, 1.0)]
        job.absorb(
            table(spark, "latitude double, longitude double", points),
            batch_id if batch_id != 2 else 1,
        )
        assert len(job.summary.read().first().cells) <= job.counters

    exact_counts, total = Counter(cells), len(cells)
    reported = {
        y: estimate
        for y, x, estimate, n_total in collect_rows(job.result())
        if (x, n_total) == (-1, total)
    }
    assert {
        cell for cell, count in exact_counts.items() if count >= 0.002 * total
    } <= reported.keys()
    assert all(exact_counts[cell] >= 0.001 * total for cell in reported)
    assert all(
        0 <= exact_counts[cell] - estimate <= 0.0005 * total
        for cell, estimate in reported.items()
    )
    assert any(exact_counts[cell] != estimate for cell, estimate in reported.items())


def test_stratified_sample_is_uniform_deterministic_and_weighted(spark):
    row_id = F.col("id")
    line = F.when(row_id < 3, "tiny").when(
        row_id % 30 != 0, (row_id % 30).cast("string")
    )
    records_df = spark.range(30_000).select(
        row_id.alias("record_id"), line.alias("linha")
    )
    sample_df = sample_lines(records_df)
    assert_rows(
        sample_df, sample_lines(records_df.orderBy(F.desc("record_id")).repartition(5))
    )
    assert sample_df.intersect(sample_lines(records_df, seed=1)).count() < 200

    stats_df = sample_df.groupBy("linha").agg(
        F.count("*"), F.max("line_records"), F.sum("weight")
    )
    line_sizes = collect_rows(records_df.groupBy("linha").count())
    assert_rows(
        stats_df,
        [(line, min(size, 50), size, float(size)) for line, size in line_sizes],
    )
    assert 0.46 < sample_df.agg(F.avg("record_id")).first()[0] / 30_000 < 0.54


def douglas_peucker(points: list[tuple], first: int, last: int) -> set[int]:
    def distance_to_segment(index: int) -> float:
        (y, x), (y0, x0), (y1, x1) = points[index], points[first], points[last]
        dx, dy = x1 - x0, y1 - y0
        fraction = (
            min(1, max(0, ((x - x0) * dx + (y - y0) * dy) / (dx * dx + dy * dy)))
            if dx or dy
            else 0
        )
        return math.dist((x, y), (x0 + fraction * dx, y0 + fraction * dy))

    farthest = max(range(first + 1, last), key=distance_to_segment, default=None)
    if farthest is None or distance_to_segment(farthest) <= 0.0005:
        return {first, last}
    return douglas_peucker(points, first, farthest) | douglas_peucker(
        points, farthest, last
    )


@pytest.mark.parametrize(
    "max_span_fixes", [500_000, 60], ids=["in tasks", "split by Spark"]
)
def test_simplified_tracks_match_recursive_douglas_peucker(spark, max_span_fixes):
    rng = random.Random(1)
    random_walk = [(-20.0, -41.0)]
    for _ in range(150):
        random_walk.append(
            tuple(
                coord + rng.choice([0, rng.gauss(0, 0.0006)])
                for coord in random_walk[-1]
            )
        )
    tracks = {
        "walk": random_walk,
        "there and back, with ties": [
            (1.0, 1.0),
            (1.0, 1.25),
            (1.0, 1.5),
            (1.0, 1.5),
            (1.0, 1.25),
            (1.0, 1.0),
        ],
        "parked": [(2.0, 2.0)] * 100,
        "one fix": [(3.0, 3.0)],
    }
    records, expected = [], []
    for code, points in tracks.items():
        vertex_indices = sorted(douglas_peucker(points, 0, len(points) - 1))
        for i, (latitude, longitude) in enumerate(points):
            fix = {
                "codigo": code,
                "captured_at": START,
                "datahora": START_MS + i,
                "latitude": latitude,
                "longitude": longitude,
            }
            if i in vertex_indices:
                expected.append(
                    (
                        len(records),
                        code,
                        START.date(),
                        vertex_indices.index(i) + 1,
                        latitude,
                        longitude,
                    )
                )
            records += [
                fix | {"record_id": len(records)},
                fix | {"record_id": len(records) + 1, "latitude": 50.0},
            ]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 40)
    try:
        assert_rows(
            simplify_tracks(
                create_archive_df(spark, "bus_positions", records),
                max_span_fixes=max_span_fixes,
            ),
            expected,
        )
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_progress_has_one_batch_per_day_and_step(spark, awkward_archive):
    progress_df = workflows.step_progress(spark, awkward_archive)
    assert progress_df.filter(F.col("duration_ms") >= 0).count() == progress_df.count()
    sql = """
        SELECT step_no, dense_rank() OVER (ORDER BY day) - 1 AS batch_no, day,
               count(*) FILTER (step_no = 1 OR linha = 'BRTLAGO') AS rows_in,
               count(*) FILTER (linha = 'BRTLAGO') AS rows_out
        FROM (SELECT linha, captured_at::DATE AS day, unnest([1, 2]) AS step_no FROM bus_positions)
        GROUP BY step_no, day"""
    assert_matches_sql(progress_df.drop("duration_ms"), awkward_archive, sql)


def test_union_of_clean_and_quarantined_records_equals_input(
    spark, tmp_path, awkward_archive
):
    records_df = read_table(spark, awkward_archive, "bus_positions")
    validated = ValidatedPositions(spark, str(tmp_path))
    validated.write(records_df)
    assert_rows(
        validated.clean().unionByName(validated.quarantine().drop("faults")), records_df
    )
