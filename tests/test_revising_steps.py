"""Tests for steps that retract rows: after each micro-batch, output matches a batch query over all input so far."""

import random
import threading

import pytest

from steerline.plans.steps import Step, StepValidationError, run_chain
from steerline.storage import tables
from steerline.streaming.changes import ChangelogTable, replay_changelog
from tests.chains import TRIGGER_INTERVAL, Chain, delete_last_commit
from tests.support import assert_rows, table

INPUT_SCHEMA = "codigo string, linha string, seen int"
VEHICLES_STEP = Step(
    "SELECT codigo, max_by(linha, seen) AS linha, max(seen) AS seen FROM input1 GROUP BY 1",
    key="codigo",
)
LINES_STEP = Step(
    "SELECT linha, count(*) AS n, max(seen) AS seen FROM input2 GROUP BY linha",
    key="linha",
)


def test_line_change_propagates_retractions_and_batch_retry_is_idempotent(
    spark, tmp_path
):
    chain = Chain(spark, tmp_path, INPUT_SCHEMA).deliver(
        ("a", "X", 1), ("b", "X", 5), ("c", None, 2), (None, "", 3)
    )
    workflow = chain.open(
        VEHICLES_STEP, LINES_STEP, "SELECT linha, n FROM input3 WHERE n >= 2"
    ).run()
    chain.deliver(("b", None, 6), ("a", "older", 0))
    workflow.run()
    for step_number in (1, 2, 3):
        delete_last_commit(workflow, step_number)
    resumed = chain.open().run()

    assert_rows(
        resumed.stored(1).filter("_batch = 1"),
        [("b", "X", 5, -1, 1), ("b", None, 6, 1, 1)],
    )
    assert_rows(resumed.output(2), [("X", 1, 1), (None, 2, 6), ("", 1, 3)])
    assert_rows(resumed.stored(), [("X", 2, 1, 0), ("X", 2, -1, 1), (None, 2, 1, 1)])
    assert resumed.open_groups(1).count() == 4
    with pytest.raises(StepValidationError, match="could no longer withdraw"):
        resumed.swap(3, "SELECT linha, n FROM input3")
    resumed.replay(3, "SELECT n FROM input3")
    assert_rows(resumed.run().output(), zip([1, 1, 2]))


def test_reopened_workflow_keeps_original_bucket_count(spark, tmp_path):
    step = Step(
        "SELECT linha, count(DISTINCT codigo) AS n FROM input1 GROUP BY linha",
        key="linha",
    )
    lines = [f"line {number}" for number in range(3)]
    Chain(spark, tmp_path, INPUT_SCHEMA, buckets=64).deliver(
        *(("a", line, 1) for line in lines)
    ).open(step).run()
    reopened = (
        Chain(spark, tmp_path, INPUT_SCHEMA, buckets=1)
        .deliver(*(("b", line, 2) for line in lines))
        .open()
        .run()
    )
    assert_rows(reopened.output(), [(line, 2) for line in lines])


@pytest.mark.parametrize(
    "step",
    [
        Step(
            "SELECT linha, count(*) AS n FROM input1 GROUP BY linha HAVING count(*) % 2 = 1",
            key="linha",
        ),
        Step(
            "SELECT linha, codigo, count(*) AS n FROM input1 GROUP BY linha, codigo",
            key="linha",
        ),
        Step(
            "SELECT seen, count(DISTINCT codigo) AS n FROM input1 GROUP BY 1 ORDER BY n DESC, seen LIMIT 2",
            key=(),
        ),
        Step(
            "SELECT linha FROM input1 WHERE seen > 1 EXCEPT ALL SELECT linha FROM input1 WHERE seen < 2",
            key="linha",
        ),
    ],
    ids=["having", "coarser key", "top two", "bag difference"],
)
def test_sql_requiring_recomputation_matches_batch_result_after_each_micro_batch(
    spark, tmp_path, step
):
    rng = random.Random(4)
    chain = Chain(spark, tmp_path, INPUT_SCHEMA)
    workflow = chain.open(step)
    for size in (12, 3, 4):
        chain.deliver(
            *(
                (rng.choice("abc"), rng.choice(["X", "Y", None]), rng.randrange(6))
                for _ in range(size)
            )
        )
        assert_rows(workflow.run().output(), run_chain(chain.inbox.read(), [step]))


def test_join_of_aggregate_with_input_stays_correct_during_hot_swaps(spark, tmp_path):
    steps = [
        Step(
            "SELECT linha, max(seen) AS newest FROM input1 GROUP BY linha", key="linha"
        ),
        Step(
            "SELECT linha, codigo, newest - seen AS age FROM input2 JOIN input1 USING (linha)",
            key="linha",
        ),
    ]
    chain = Chain(spark, tmp_path, INPUT_SCHEMA, files_per_batch=2)
    producer = threading.Thread(
        target=lambda: [chain.deliver(("a", "XY"[seen % 2], seen)) for seen in range(8)]
    )
    with chain.open(*steps).start(TRIGGER_INTERVAL) as workflow:
        producer.start()
        for revision in range(4):
            workflow.swap(
                1 + revision % 2, f"{steps[revision % 2].sql} -- edit {revision}"
            )
        producer.join()
        workflow.drain()
    assert_rows(workflow.output(), run_chain(chain.inbox.read(), steps))


def test_late_right_side_row_retracts_except_result(spark, tmp_path):
    left = Chain(spark, tmp_path, "linha string")
    right = Chain(spark, tmp_path / "right", "linha string")
    step = "-- @key linha\n-- @sets\nSELECT * FROM input1 EXCEPT SELECT * FROM running"
    left.deliver(("X",), ("X",), ("Y",), (None,))
    right.deliver(("Z",))
    workflow = left.open(step, running=right.inbox.stream()).run()
    assert_rows(workflow.output(), zip(["X", "Y", None]))
    right.deliver(("X",), (None,))
    left.deliver(("Z",), ("Y",))
    assert_rows(
        workflow.run().stored().filter("_batch = 1"), [("X", -1, 1), (None, -1, 1)]
    )


@pytest.mark.parametrize(
    "second, reason",
    [
        (LINES_STEP.sql, "must declare a key"),
        ("SELECT * FROM input2 LIMIT 3", "must declare a key"),
        ("SELECT *, :run_no AS run_no FROM input2", "UNBOUND_SQL_PARAMETER"),
        (
            Step("SELECT count(*) AS n FROM input2", key="linha"),
            "does not return its key",
        ),
        (
            Step("SELECT upper(linha) AS line FROM input2", key="line"),
            "input2 does not have its key",
        ),
        (
            Step("SELECT linha, count(*) OVER () AS n FROM input2", key="linha"),
            "depend on those of others",
        ),
        ("-- @snapshots linha\nSELECT * FROM input2", "can be withdrawn"),
    ],
)
def test_rejects_step_that_cannot_retract_rows(spark, tmp_path, second, reason):
    with pytest.raises(StepValidationError, match=f"step 2.*{reason}"):
        Chain(spark, tmp_path, INPUT_SCHEMA).open(VEHICLES_STEP, second)


def test_changelog_size_scales_with_current_state_not_history(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "_MAX_WRITES_PER_PARTITION", 2)
    changelog = ChangelogTable(spark, str(tmp_path), buckets=1)
    schema = "_key int, value int, _change bigint"
    for batch_id in range(7):
        changes = [(1, batch_id, 5000), *[(1, batch_id - 1, -5000)] * bool(batch_id)]
        assert_rows(
            changelog.add(table(spark, schema, changes), batch_id).drop("_batch"),
            changes,
        )
    retained_df = changelog.with_keys_of(table(spark, schema, changes), [0])
    assert retained_df.count() == 3
    assert_rows(replay_changelog(retained_df), [(1, 6)] * 5000)
