"""Tests for batch SQL over complete snapshots and for user-defined functions in steps."""

import random
from dataclasses import replace

import pytest

from steerline.jobs.step_kinds import MEDIAN_GAP_STEP
from steerline.plans.steps import (
    Snapshots,
    Step,
    StepValidationError,
    Watermark,
    run_chain,
)
from tests.chains import TRIGGER_INTERVAL, Chain, delete_last_commit
from tests.support import assert_rows, haversine_m, table

INPUT_SCHEMA = "snapshot int, size int, linha string, speed int"
SIZED = Snapshots("snapshot", "size")
WHOLE = Snapshots("snapshot")
STRIPPED = "steerline.functions.spacing:stripped"
UPPER = "steerline.functions.spacing:stripped_upper"


@pytest.mark.parametrize("files_per_batch", [1, None])
def test_each_result_uses_exactly_one_complete_snapshot(
    spark, tmp_path, files_per_batch
):
    rank_sql = "SELECT linha, speed, row_number() OVER (ORDER BY speed DESC) AS place FROM input1 ORDER BY place LIMIT 2;"
    totals_sql = "SELECT snapshot, linha, sum(speed * place) AS total FROM input2 GROUP BY snapshot, ROLLUP(linha)"
    chain = Chain(spark, tmp_path, INPUT_SCHEMA, files_per_batch)
    chain.deliver((1, 3, "X", 10), (2, 2, "X", 70)).deliver(
        (1, 3, "Y", 30), (3, 1, "X", 5)
    )
    workflow = chain.open(
        Step(rank_sql, snapshots=SIZED), Step(totals_sql, snapshots=WHOLE)
    ).run()
    assert_rows(workflow.output(1), [(3, "X", 5, 1)])

    delete_last_commit(workflow, 1)
    resumed = chain.deliver((1, 3, "X", 20)).open().run()
    assert_rows(resumed.output(1), [(3, "X", 5, 1), (1, "Y", 30, 1), (1, "X", 20, 2)])
    assert_rows(
        resumed.output(),
        [(3, "X", 5), (3, None, 5), (1, "X", 40), (1, "Y", 30), (1, None, 70)],
    )


@pytest.mark.parametrize(
    "sql, reason",
    [
        (
            "SELECT linha, count(*) AS n FROM input1 GROUP BY ROLLUP(linha)",
            "partition by snapshot",
        ),
        (
            "SELECT snapshot, count(*) AS n FROM input1 GROUP BY ROLLUP(snapshot)",
            "partition by snapshot",
        ),
        (
            "SELECT * FROM input1 WHERE speed >= (SELECT avg(speed) FROM input1)",
            "partition by snapshot",
        ),
        ("SELECT size FROM input1", "UNRESOLVED_COLUMN"),
        ("SELECT 1 AS n", "reads none"),
    ],
)
def test_rejects_sql_that_mixes_snapshots(spark, tmp_path, sql, reason):
    with pytest.raises(StepValidationError, match=reason):
        Chain(spark, tmp_path, INPUT_SCHEMA).open(Step(sql, snapshots=SIZED))


def test_udf_edits_survive_restart_and_invalid_udfs_do_not_stop_queries(
    spark, tmp_path
):
    udf_step = Step(
        "SELECT tidy(linha) AS linha FROM input1", functions={"tidy": STRIPPED}
    )
    invalid_edits = [
        (2, "SELECT tidy(linha) AS linha FROM input2", "UNRESOLVED_ROUTINE"),
        (
            1,
            replace(udf_step, functions={"tidy": f"{STRIPPED}_nowhere"}),
            "cannot load",
        ),
        (
            1,
            replace(udf_step, functions={"tidy": "builtins:dict"}),
            "no Spark user-defined function",
        ),
        (
            1,
            replace(udf_step, functions={"tidy": STRIPPED, "upper": UPPER}),
            "not a free name",
        ),
    ]
    chain = Chain(spark, tmp_path, "linha string").deliver((" é1a\t ",))
    with chain.open(udf_step, "SELECT * FROM input2").start(
        TRIGGER_INTERVAL
    ) as workflow:
        workflow.drain()
        run_ids = [query.runId for query in workflow.queries.values()]
        for step_number, edit, reason in invalid_edits:
            with pytest.raises(StepValidationError, match=reason):
                workflow.swap(step_number, edit)
        assert [
            query.runId for query in workflow.queries.values() if query.isActive
        ] == run_ids
        workflow.swap(1, replace(udf_step, functions={"tidy": UPPER}))
    assert_rows(
        chain.deliver((" é2a ",), (None,)).open().run().output(),
        zip(["é1a\t", "é2A", None]),
    )
    assert not spark.catalog.functionExists("tidy")


def test_gaps_match_brute_force_nearest_neighbor_distances(spark):
    rng = random.Random(1)
    points = [
        (rng.uniform(-90, 90), rng.choice([179.99, -179.99, rng.uniform(-180, 180)]))
        for _ in range(150)
    ]
    rows = [
        (n % 2, rng.choice("abcdef"), rng.choice("XY"), *rng.choice(points))
        for n in range(300)
    ]
    rows += [
        (0, "a", "alone", 1.0, 1.0),
        (0, "a", "alone", 1.0, 2.0),
        (7, "a", "X", 1.0, 1.0),
    ]
    expected = []
    for snapshot, vehicle, line, *position in rows:
        neighbors = [
            other[3:]
            for other in rows
            if (other[0], other[2]) == (snapshot, line) and other[1] != vehicle
        ]
        expected += (
            [(snapshot, min(haversine_m(position, other) for other in neighbors))]
            if neighbors
            else []
        )
    records = table(
        spark,
        "snapshot_id bigint, codigo string, linha string, latitude double, longitude double",
        rows,
    )
    step = Step(
        "SELECT * FROM gaps(TABLE(input1) PARTITION BY snapshot_id)",
        functions=MEDIAN_GAP_STEP.functions,
    )
    assert_rows(run_chain(records, [step]), expected)


def test_directives_are_parsed_from_comments_and_serialized_with_step():
    sql = f"""
    -- @author somebody
    -- @watermark input1.at 2 hours
    -- @snapshots snapshot size
    -- @key
    -- @function tidy {STRIPPED}
    SELECT `a b`, '-- input3' /* input4 */ FROM Input2
    """
    step = Step.from_text(sql, {"n": 1})
    assert step == Step(
        sql,
        {"n": 1},
        [Watermark("at", "2 hours", "input1")],
        SIZED,
        (),
        False,
        {"tidy": STRIPPED},
    )
    assert Step.from_json(step.to_json()) == step
    assert step.names() == {"select", "a b", "from", "input2"}
    assert step.edited("SELECT 1", {"m": 2}) == replace(
        step, sql="SELECT 1", params={"n": 1, "m": 2}
    )
