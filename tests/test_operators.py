"""Tests comparing the skew-safe operators with brute-force reference implementations."""

import heapq
import itertools
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from steerline.functions.clock import floor_div
from steerline.operators import graph
from steerline.operators.ordered import (
    BLOCK_COLUMN,
    Timeline,
    as_of_join,
    carry_forward,
    running_totals,
    split_skewed_blocks,
    with_neighbours,
)
from steerline.operators.quantiles import exact_quantiles
from steerline.operators.runs import Measure, RunRule, count_rows
from steerline.operators.skew import salted_join, tiled_join
from tests.support import assert_rows, largest_task_share, get_physical_plan, table

SCHEMA = "key string, at bigint, value bigint"


@pytest.fixture(scope="module")
def tracks() -> dict:
    """Return a dense track, a sparse track with empty blocks and a single-row track. Null is a valid key."""
    rng = random.Random(0)
    times = {
        "busy": rng.sample(range(-150, 150), 200),
        None: rng.sample(range(2000), 30),
        "single": [7],
    }
    return {
        key: [(t, rng.choice([None, 1, 1, 1, 1, 2])) for t in sorted(ts)]
        for key, ts in times.items()
    }


@pytest.fixture(scope="module")
def rows(spark, tracks):
    return table(
        spark, SCHEMA, [(key, *row) for key, track in tracks.items() for row in track]
    )


@pytest.fixture(params=[1, 10], ids="blocks of {}".format)
def timeline(request) -> Timeline:
    return Timeline(["key"], ["at"], floor_div("at", request.param))


def test_neighbours_span_block_boundaries(rows, tracks, timeline):
    expected = []
    for key, track in tracks.items():
        times = [None, *(t for t, _ in track), None]
        expected += [(key, *window) for window in zip(times, times[1:], times[2:])]
    assert_rows(
        with_neighbours(rows, timeline, "at").select(
            "key", "previous.at", "at", "next.at"
        ),
        expected,
    )


def test_running_totals_and_forward_fill_span_block_boundaries(rows, tracks, timeline):
    expected = []
    for key, track in tracks.items():
        filled = itertools.accumulate(
            (value for _, value in track), lambda acc, x: acc if x is None else x
        )
        expected += [
            (key, t, row_number, last)
            for row_number, ((t, _), last) in enumerate(zip(track, filled), 1)
        ]
    result_df = carry_forward(
        running_totals(rows, timeline, number=F.lit(1)), timeline, value=F.col("value")
    )
    assert_rows(result_df.select("key", "at", "number", "value"), expected)


def test_as_of_join_distributes_skewed_timestamp_across_tasks(spark):
    left_df = spark.range(60_000).select(
        "id", F.lit("hot").alias("key"), F.lit(5).alias("at")
    )
    events_df = table(
        spark, "key string, at int, value int", [("hot", 5, 1), ("hot", 6, 2)]
    )
    joined_df = as_of_join(
        left_df, events_df, Timeline(["key"], ["at"], F.lit(0)), "value"
    )
    assert_rows(joined_df.groupBy("value").count(), [(1, 60_000)])
    block_counts_df = (
        spark.read.parquet(*joined_df.inputFiles()).groupBy("_block").count()
    )
    assert block_counts_df.agg(F.max("count")).first()[0] < 15_000


def test_as_of_join_matches_latest_event_at_or_before_timestamp(spark, timeline):
    left_df = table(
        spark,
        "key string, at bigint",
        [("a", 4), ("a", 5), ("a", 5), ("a", 99), ("b", 99)],
    )
    events_df = table(
        spark, SCHEMA, [("a", 5, 1), ("a", 6, 2), ("a", 100, 3), ("c", 0, 4)]
    )
    expected = [("a", 4, None), ("a", 5, 1), ("a", 5, 1), ("a", 99, 2), ("b", 99, None)]
    assert_rows(as_of_join(left_df, events_df, timeline, "value"), expected)


def test_runs_are_merged_across_blocks(rows, tracks, timeline):
    rule = RunRule(
        timeline,
        ["value"],
        continues=lambda prev, curr: prev["value"].eqNullSafe(curr["value"]),
        measures={"n": count_rows(), "top": Measure(F.col("at"), F.max)},
        legs={"span": lambda prev, curr: curr["at"] - prev["at"]},
        keep=F.col("n") >= 2,
    )
    expected = []
    for key, track in tracks.items():
        for _, run_rows in itertools.groupby(track, lambda row: row[1]):
            times = [t for t, _ in run_rows]
            if len(times) >= 2:
                expected.append(
                    (
                        key,
                        times[0],
                        len(times),
                        times[-1],
                        float(times[-1] - times[0]),
                        times[-1] == track[-1][0],
                    )
                )
    assert_rows(
        rule.runs(rows).select("key", "first.at", "n", "top", "span", "is_latest"),
        expected,
    )


def test_skewed_block_is_split_by_range(spark):
    skewed_df = spark.range(60_000).select(
        F.lit("hot").alias("key"), F.lit(0).alias("at"), "id"
    )
    split_df, timeline = split_skewed_blocks(
        skewed_df, Timeline(["key"], ["at", "id"], F.col("at"))
    )
    assert (
        split_df.groupBy(BLOCK_COLUMN).count().agg(F.max("count")).first()[0] < 10_000
    )
    numbered_df = running_totals(split_df, timeline, number=F.lit(1))
    assert numbered_df.filter(F.col("number") == F.col("id") + 1).count() == 60_000


def test_exact_quantiles_match_numpy(spark):
    rng = random.Random(1)
    groups = {
        "one": [4.0],
        "two": [1.0, 2.0],
        "many": [rng.randrange(300) / 4 for _ in range(500)],
    }
    histogram = table(
        spark,
        "key string, value double",
        [(key, v) for key, values in groups.items() for v in values],
    )
    histogram = histogram.groupBy("key", "value").count()
    probs = {"low": 0.15, "median": 0.5, "top": 1.0}
    for interpolate, method in ((True, "linear"), (False, "lower")):
        result_df = exact_quantiles(
            histogram, ["key"], "value", F.floor(F.col("value") / 7), probs, interpolate
        )
        expected = [
            (key, len(v), *np.quantile(v, list(probs.values()), method=method).tolist())
            for key, v in groups.items()
        ]
        assert_rows(result_df, expected)


def test_connected_components_handle_long_chain_star_and_duplicate_edges(spark):
    chain = random.Random(2).sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(500, 520)),
        (700, 701),
        (701, 700),
        (800, 800),
    ]
    expected = [
        *((node, 0) for node in range(1, 200)),
        *((node, 500) for node in (*range(501, 520), 999)),
        (701, 700),
    ]
    assert_rows(
        graph.connected_components(table(spark, "a bigint, b bigint", edges)), expected
    )


def dijkstra(edges: dict, source: int) -> dict:
    shortest, queue = {}, [(0, 0, source)]
    while queue:
        cost, hops, node = heapq.heappop(queue)
        if node not in shortest:
            shortest[node] = (cost, hops)
            for (start, end), weight in edges.items():
                if start == node:
                    heapq.heappush(queue, (cost + weight, hops + 1, end))
    return shortest


def test_shortest_paths_match_dijkstra_at_any_depth(spark):
    rng = random.Random(3)
    edges = {
        (rng.randrange(40), rng.randrange(40)): rng.choice([2, 3, 30, 60])
        for _ in range(25)
    }
    edges |= {(node, node + 1): 1 for node in range(39)} | {
        (node, node + 1): 0 for node in range(50, 69)
    }
    expected = [
        (s, t, *path)
        for s in range(70)
        for t, path in dijkstra(edges, s).items()
        if t != s
    ]
    df = table(
        spark,
        "source bigint, target bigint, cost bigint",
        [(*edge, cost) for edge, cost in edges.items()],
    )
    assert_rows(graph.shortest_paths(df), expected)


def random_points(
    rng: random.Random, count: int, spread: float
) -> list[tuple[float, float]]:
    """Generate points near a city, on both sides of the antimeridian and around the South Pole."""
    centres = [(-20.3, -41.5, 1), (0.0, 180.0, 1), (-90 + spread, 0.0, 180 / spread)]
    return [
        (
            lat + rng.uniform(-spread, spread),
            (lon + rng.uniform(-spread, spread) * lon_scale + 180) % 360 - 180,
        )
        for lat, lon, lon_scale in rng.choices(centres, k=count)
    ]


def test_salted_join_distributes_hot_key_across_tasks(spark):
    df = spark.range(6000).withColumn(
        "key", F.when(F.col("id") % 3 > 0, -1).otherwise(F.nullif("id", F.lit(0)))
    )
    lookup_df = df.filter("key % 2 <> 0").groupBy("key").count()
    joined_df = salted_join(
        df.hint("merge"), lookup_df, ["key"], "count", F.col("id"), "left"
    )
    assert_rows(joined_df, df.join(lookup_df, "key", "left"))
    assert re.search(
        r"hashpartitioning\(key#\w+, _share#", get_physical_plan(joined_df)
    )


def test_tiled_join_splits_key_skewed_on_both_sides_and_emits_each_pair_once(spark):
    key = (
        F.when(F.col("id") % 3 > 0, -1).otherwise(F.nullif("id", F.lit(0))).alias("key")
    )
    left = spark.range(600).select(key, "id")
    right = spark.range(3, 300).select(key, F.col("id").alias("other"))
    left = left.union(left.filter("id < 5"))
    joined_df = tiled_join(
        left, right, ["key"], F.col("id"), F.col("other"), block_rows=32
    )
    assert_rows(joined_df, left.join(right, "key"))
    assert largest_task_share(
        joined_df
    ) < 0.5 and "BroadcastHashJoin LeftOuter" in get_physical_plan(joined_df)
    assert tiled_join(
        left, right.limit(0), ["key"], F.col("id"), F.col("other"), block_rows=32
    ).isEmpty()
