"""Tests for watermarked steps: windows, late rows, stream-stream joins, and edits that resume from saved state."""

import random

import pytest

from steerline.jobs.step_kinds import AROUND_ALERTS_SQL, step_join_workflow
from steerline.plans.steps import Step, StepValidationError, Watermark, run_chain
from tests.chains import TRIGGER_INTERVAL, Chain, delete_last_commit, minute
from tests.support import assert_rows

SELECT_ALL_SQL = "SELECT * FROM input1"
INPUT_SCHEMA = "linha string, at timestamp, speed int"
WINDOWED_SQL = """
-- @watermark at 2 minutes
SELECT linha, window.start, count(*) AS n, count_if(speed > 60) AS n_fast FROM input2
GROUP BY linha, window(at, '5 minutes')
"""


def test_windows_emit_once_and_late_rows_are_quarantined_across_a_crash(
    spark, tmp_path
):
    chain = Chain(spark, tmp_path, INPUT_SCHEMA, track_progress=True)
    first_run = (
        chain.deliver(("A", minute(1), 0), (None, minute(4.9), 0), ("A", minute(7), 0))
        .open(SELECT_ALL_SQL, WINDOWED_SQL)
        .run()
    )
    delete_last_commit(first_run, 2)
    late_rows = [
        ("A", minute(2), 0),
        ("A", minute(2), 0),
        ("never seen", minute(4.99), 0),
    ]
    second_run = (
        chain.deliver(
            *late_rows, ("A", minute(5), 0), ("A", minute(11.9), 0), ("A", None, 0)
        )
        .open()
        .run()
    )
    chain.deliver(("A", minute(6), 0))

    assert_rows(
        second_run.run().output(), [("A", minute(0), 1, 0), (None, minute(0), 1, 0)]
    )
    assert_rows(
        second_run.late_rows(2).drop("_batch"), [(*row, minute(5)) for row in late_rows]
    )
    assert_rows(
        second_run.open_groups(2).select("window.start", "count"),
        [(minute(5), 3), (minute(10), 1)],
    )
    assert_rows(
        second_run.progress()
        .filter("step_no = 2")
        .selectExpr("sum(rows_in)", "sum(rows_out)"),
        [(10, 2)],
    )
    assert second_run.output(1).count() == 10


def test_state_stays_bounded_and_rows_are_late_only_for_closed_sliding_windows(
    spark, tmp_path
):
    chain = Chain(spark, tmp_path, INPUT_SCHEMA)
    state_sizes = []
    sliding_sql = WINDOWED_SQL.replace("input2", "input1").replace(
        "'5 minutes'", "'10 minutes', '5 minutes'"
    )
    with chain.open(sliding_sql).start(TRIGGER_INTERVAL) as workflow:
        for start in range(0, 100, 20):
            chain.deliver(*(("A", minute(start + offset), 0) for offset in range(20)))
            workflow.drain()
            state_sizes.append(workflow.open_groups(1).count())
        chain.deliver(("A", minute(93), 0))
        workflow.drain()
    assert state_sizes == [2] * 5
    assert_rows(workflow.output().select("n"), zip([5] + [10] * 18))
    assert_rows(workflow.late_rows(1).select("_due_at"), [(minute(95),)])


def test_swap_preserves_open_windows_and_rejects_incompatible_state(spark, tmp_path):
    expected_errors = {
        WINDOWED_SQL.replace("BY linha", "BY linha, speed"): "does not fit.*speed:int",
        WINDOWED_SQL.replace("count(*)", "sum(speed)"): "does not fit.*sum:bigint",
        WINDOWED_SQL.replace(
            "'5 minutes'", "'1 minute'"
        ): "windows 0 to 300 s, not 0 to 60 s",
    }
    chain = Chain(spark, tmp_path, INPUT_SCHEMA).deliver(
        ("A", minute(1), 50), ("A", minute(8), 50), ("A", minute(8), 70)
    )
    with chain.open(SELECT_ALL_SQL, WINDOWED_SQL).start(TRIGGER_INTERVAL) as workflow:
        workflow.drain()
        run_ids = [query.runId for query in workflow.queries.values()]
        for sql, reason in expected_errors.items():
            with pytest.raises(StepValidationError, match=reason):
                workflow.swap(2, sql)
        assert [
            query.runId for query in workflow.queries.values() if query.isActive
        ] == run_ids

        workflow.swap(
            2,
            WINDOWED_SQL.replace("> 60", "> 40").replace(
                "'5 minutes'", "'300 seconds'"
            ),
        )
        chain.deliver(("A", minute(9), 50), ("A", minute(30), 0))
        workflow.drain()
        assert workflow.queries[1].runId == run_ids[0]
        assert all(
            progress.batchId > 1 for progress in workflow.queries[2].recentProgress
        )
    assert_rows(workflow.output(), [("A", minute(0), 1, 0), ("A", minute(5), 3, 2)])


def test_stream_stream_join_matches_batch_join_and_evicts_expired_state(
    spark, tmp_path
):
    rng = random.Random(1)
    times = sorted(
        (rng.randrange(600) / 4 for _ in range(300)),
        key=lambda time: time + 9 * rng.random(),
    )
    rows = [
        (n, minute(time), rng.choice(["a", "b", None]), 0.0, None, rng.random())
        for n, time in enumerate(times)
    ]
    schema = "record_id int, captured_at timestamp, codigo string, latitude double, longitude int, velocidade double"
    watermarks = [
        Watermark("captured_at", "10 minutes", view) for view in ("input1", "input2")
    ]
    chain = Chain(spark, tmp_path, schema)
    steps = [
        f"{SELECT_ALL_SQL} WHERE velocidade > 0.7",
        Step(AROUND_ALERTS_SQL, {"bound": 120}, watermarks),
    ]

    chain.deliver(*rows[:100]).open(*steps).run()
    with chain.open().start(TRIGGER_INTERVAL) as lagging_workflow:
        lagging_workflow.queries[1].stop()
        chain.deliver(*rows[100:200])
        lagging_workflow.queries[2].processAllAvailable()
    workflow = chain.deliver(*rows[200:]).open().run()

    assert_rows(workflow.output(), run_chain(chain.inbox.read(), steps))
    for side in ("left", "right"):
        state_df = workflow.waiting_rows(2, side)
        assert (
            not state_df.isEmpty()
            and state_df.filter(state_df.captured_at < minute(130)).isEmpty()
        )
    with pytest.raises(StepValidationError, match="only the state of aggregations"):
        workflow.swap(
            2, AROUND_ALERTS_SQL.replace("near.codigo = alert.codigo AND", "")
        )
    chain.deliver((999, minute(3), "a", 0.0, None, 0.0))
    assert_rows(workflow.run().late_rows(2, "input1").select("record_id"), [(999,)])


@pytest.mark.parametrize("files_per_batch", [None, 1])
def test_interval_join_matches_batch_join_and_buffers_only_unexpired_rows(
    spark, tmp_path, files_per_batch
):
    rng = random.Random(1)
    times = sorted(
        (rng.randrange(600) / 4 for _ in range(300)),
        key=lambda time: time + 9 * rng.random(),
    )
    rows = [
        (n, minute(time), rng.choice(["a", "b", None]), 0.0, None, rng.random())
        for n, time in enumerate(times)
    ]
    rows += [rows[-1], (300, None, "a", 0.0, None, 0.9)]
    schema = "record_id int, captured_at timestamp, codigo string, latitude double, longitude int, velocidade double"
    watermarks = [
        Watermark("captured_at", "10 minutes", view) for view in ("input1", "input2")
    ]
    chain = Chain(spark, tmp_path, schema, files_per_batch)
    steps = [
        f"{SELECT_ALL_SQL} WHERE velocidade > 0.7",
        Step(AROUND_ALERTS_SQL, {"bound": 120}, watermarks, within=":bound seconds"),
    ]

    delete_last_commit(chain.deliver(*rows[:100]).open(*steps).run(), 2)
    with chain.open().start(TRIGGER_INTERVAL) as lagging_workflow:
        lagging_workflow.queries[1].stop()
        chain.deliver(*rows[100:200])
        lagging_workflow.queries[2].processAllAvailable()
    workflow = chain.deliver(*rows[200:]).open().run()

    assert_rows(workflow.output(), run_chain(chain.inbox.read(), steps))
    timestamped_rows = [row for row in rows if row[1]]
    retention_cutoff = max(row[1] for row in timestamped_rows if row[5] > 0.7) - (
        minute(12) - minute(0)
    )
    for view, speed_threshold in (("input1", -1), ("input2", 0.7)):
        expected = [
            row[:1]
            for row in timestamped_rows
            if row[1] >= retention_cutoff and row[5] > speed_threshold
        ]
        assert_rows(workflow.waiting_rows(2, view).select("record_id"), expected)
    chain.deliver((999, minute(3), "a", 0.0, None, 0.0))
    assert_rows(
        workflow.run().late_rows(2, "input1").select("record_id", "_due_at"),
        [(999, minute(3))],
    )


def test_alert_job_buffers_rows_outside_the_state_store(spark, archives, tmp_path):
    assert not step_join_workflow(
        spark, str(archives / "sf0.001"), str(tmp_path)
    ).isEmpty()
    assert list(tmp_path.rglob("waiting/data/*")) and not list(
        tmp_path.rglob("checkpoint/state")
    )


@pytest.mark.parametrize(
    "span, join, reason",
    [
        ("5 minutes", "LEFT JOIN input1", "inner join"),
        ("5 minutes", "JOIN input2", "inner join"),
        (":unknown seconds", "JOIN input1", "span|INTERVAL"),
    ],
)
def test_interval_join_rejects_unsupported_joins_and_invalid_intervals(
    spark, tmp_path, span, join, reason
):
    join_sql = f"""
    -- @watermark input1.at 1 minute
    -- @watermark at 1 minute
    -- @within {span}
    SELECT fast.linha, stop.at FROM input2 AS fast {join} AS stop
    ON stop.linha = fast.linha AND stop.at > fast.at AND stop.at <= fast.at + INTERVAL 5 MINUTES
    """
    with pytest.raises(StepValidationError, match=reason):
        Chain(spark, tmp_path, INPUT_SCHEMA).open(
            f"{SELECT_ALL_SQL} WHERE speed > 60", join_sql
        )


def test_closed_session_windows_can_be_reaggregated_downstream(spark, tmp_path):
    sessions_sql = """
    -- @watermark at 1 minute
    SELECT linha, session_window.end AS at, count(*) AS n FROM input1 GROUP BY linha, session_window(at, :gap)
    """
    hourly_sql = "-- @watermark at 0 seconds\nSELECT window.start, sum(n) AS n FROM input2 GROUP BY window(at, '1 hour')"
    chain = Chain(spark, tmp_path, INPUT_SCHEMA).deliver(
        *(("A", minute(offset), 0) for offset in (0, 2, 20, 70, 90))
    )
    workflow = chain.open(
        Step.from_text(sessions_sql, {"gap": "5 minutes"}), hourly_sql
    ).run()
    chain.deliver(("A", minute(21), 0))
    assert_rows(
        workflow.run().output(1),
        [("A", minute(7), 2), ("A", minute(25), 1), ("A", minute(75), 1)],
    )
    assert_rows(workflow.output(), [(minute(0), 3)])
    assert_rows(
        workflow.late_rows(1).select("at", "_due_at"), [(minute(21), minute(26))]
    )


def test_outer_join_emits_unmatched_row_after_watermark_passes_its_bound(
    spark, tmp_path
):
    join_sql = """
    -- @watermark input1.at 1 minute
    -- @watermark at 1 minute
    SELECT fast.linha, stop.at FROM input2 AS fast LEFT JOIN input1 AS stop
    ON stop.linha = fast.linha AND stop.at > fast.at AND stop.at <= fast.at + INTERVAL 5 MINUTES
    """
    chain = Chain(spark, tmp_path, INPUT_SCHEMA).deliver(
        ("A", minute(0), 99), ("B", minute(0), 99), ("A", minute(2), 0)
    )
    workflow = chain.open(f"{SELECT_ALL_SQL} WHERE speed > 60", join_sql).run()
    assert_rows(workflow.output(), [("A", minute(2))])
    chain.deliver(("C", minute(30), 99))
    assert_rows(workflow.run().output(), [("A", minute(2)), ("B", None)])


@pytest.mark.parametrize(
    "step, reason",
    [
        (
            Step(SELECT_ALL_SQL, watermarks=[Watermark("speed", "1 minute")]),
            "TIMESTAMP",
        ),
        (Step(SELECT_ALL_SQL, watermarks=[Watermark("at", "soon")]), "INTERVAL"),
        (
            Step(SELECT_ALL_SQL, watermarks=[Watermark("at", "1 minute", "input2")]),
            "no input input2",
        ),
        (
            Step(
                SELECT_ALL_SQL, watermarks=[Watermark("at", "1 minute")], key=["linha"]
            ),
            "only one of",
        ),
    ],
)
def test_invalid_watermark_is_rejected(spark, tmp_path, step, reason):
    with pytest.raises(StepValidationError, match=reason):
        Chain(spark, tmp_path, INPUT_SCHEMA).open(step)
