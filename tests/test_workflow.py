"""Tests for starting, resuming, hot-swapping, steering and replaying a streaming workflow."""

import json
import os
import threading
import time
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from steerline.analytics.current import get_latest_markers
from steerline.plans.step_files import choose, read_step_files
from steerline.plans.steps import Step, StepValidationError, keep_line
from steerline.sources.inbox import Inbox
from steerline.streaming.editing import StepFolderEditor
from steerline.streaming.workflow import Options, Workflow
from tests.support import assert_rows, table, utc

TRIGGER_INTERVAL = "20 milliseconds"
STEPS = [keep_line("A"), "SELECT id, linha, :generation AS generation FROM input2"]


class Feed:
    """Test source that delivers two rows per ID: one for line A and one for line B."""

    def __init__(self, spark, folder: Path):
        self.spark = spark
        self.root = str(folder / "workflow")
        self.inbox = Inbox(spark, str(folder / "inbox"), "id int, linha string")

    def deliver(self, row_id: int) -> None:
        self.inbox.deliver(
            table(
                self.spark, self.inbox.schema, [(row_id, "A"), (row_id, "B")]
            ).coalesce(1)
        )

    def workflow(self, steps=STEPS, **options) -> Workflow:
        return Workflow(self.inbox.stream(), steps, self.root, Options(**options))


@pytest.fixture
def feed(spark, tmp_path) -> Feed:
    return Feed(spark, tmp_path)


def test_steering_affects_only_new_rows_and_persists_across_restart(feed):
    with feed.workflow().start(TRIGGER_INTERVAL) as workflow:
        for row_id, line in enumerate(["B", "A", "x' or '1'='1"]):
            feed.deliver(row_id)
            workflow.drain()
            workflow.steer(line)
        feed.deliver(3)
        workflow.drain()
        workflow.steer("B")
    feed.deliver(4)
    assert_rows(
        feed.workflow(steps=None).run().output(),
        [(0, "A", 0), (1, "B", 1), (2, "A", 2), (4, "B", 4)],
    )


def test_swap_restarts_only_its_step_and_invalid_edit_restarts_nothing(feed):
    select_clause = "SELECT id, linha, 0 AS generation"
    expected_errors = {
        "SELEC 1": "PARSE_SYNTAX_ERROR",
        "SELECT id FROM input2": "columns would change",
        "SELECT string(id) AS id, linha, 0 AS generation FROM input2": "columns would change",
        f"{select_clause} FROM input2 ORDER BY id": "Sorting is not supported",
        f"{select_clause} FROM input1": "other inputs",
        f"{select_clause} FROM input2 LIMIT 5": "state",
        "DROP TABLE anything": "PARSE_SYNTAX_ERROR",
    }
    with feed.workflow().start(TRIGGER_INTERVAL) as workflow:
        run_ids = {step_no: query.runId for step_no, query in workflow.queries.items()}
        for sql, reason in expected_errors.items():
            with pytest.raises(StepValidationError, match=reason):
                workflow.swap(2, sql)
        assert {
            step_no: query.runId
            for step_no, query in workflow.queries.items()
            if query.isActive
        } == run_ids

        feed.deliver(0)
        workflow.drain()
        workflow.swap(
            2,
            "SELECT id * :scale AS id, linha, :generation AS generation FROM input2",
            scale=10,
        )
        feed.deliver(1)
        workflow.drain()
        assert (
            workflow.queries[1].runId == run_ids[1]
            and workflow.queries[2].runId != run_ids[2]
        )
        assert [query.name for query in workflow.queries.values()] == [
            "workflow_g0_step1",
            "workflow_g1_step2",
        ]
    assert_rows(workflow.output(), [(0, "A", 0), (10, "A", 1)])


def test_swaps_during_ingestion_do_not_drop_or_duplicate_rows(feed):
    producer = threading.Thread(
        target=lambda: [feed.deliver(row_id) for row_id in range(20)]
    )
    with feed.workflow().start(TRIGGER_INTERVAL) as workflow:
        producer.start()
        for edit in range(4):
            workflow.swap(
                1 + edit % 2, f"{workflow.steps[edit % 2].sql} -- edit {edit}"
            )
        producer.join()
        workflow.drain()
    assert_rows(workflow.output().select("id"), [(row_id,) for row_id in range(20)])


def test_replay_recomputes_history_and_preserves_previous_output(feed):
    feed.deliver(0)
    with feed.workflow().start(TRIGGER_INTERVAL) as workflow:
        workflow.drain()
        previous_df = workflow.output()
        workflow.replay(1, line="B")
        feed.deliver(1)
        workflow.drain()
        assert_rows(workflow.output(), [(0, "B", 1), (1, "B", 1)])
        first_step_run_id = workflow.queries[1].runId
        workflow.replay(2, "SELECT -id AS other FROM input2")
        workflow.drain()
        assert workflow.queries[1].runId == first_step_run_id
        with pytest.raises(StepValidationError, match="step 2"):
            workflow.replay(1, "SELECT linha FROM input1")
    assert_rows(previous_df, [(0, "A", 0)])
    assert_rows(feed.workflow(steps=None).output(), [(0,), (-1,)])


def test_resumed_chain_catches_up_and_ignores_uncommitted_files(feed):
    steps = [
        Step("SELECT id, :run_no AS run_no FROM input1 WHERE linha = 'A'"),
        "SELECT * FROM input2",
    ]
    feed.deliver(0)
    first_run = feed.workflow(steps).run(through=1)
    first_run.output(1).write.mode("append").parquet(first_run.sink(1).path)
    feed.deliver(1)
    second_run = feed.workflow(steps).run()
    Path(second_run.sink(2).path, "leftover.csv").write_text("id,run_no\n9,9\n")
    committed_files = set(second_run.output().inputFiles())
    third_run = feed.workflow(steps).run()
    assert_rows(third_run.output(), [(0, 1), (1, 2)])
    assert set(third_run.output().inputFiles()) == committed_files


def test_swap_recovers_step_that_failed_on_invalid_data(feed):
    feed.deliver(0)
    with feed.workflow(["SELECT CAST(linha AS INT) AS n FROM input1"]).start(
        TRIGGER_INTERVAL
    ) as workflow:
        with pytest.raises(Exception, match="CAST_INVALID_INPUT"):
            workflow.drain()
        assert len(workflow.failures()) == 1
        workflow.swap(1, "SELECT coalesce(try_cast(linha AS INT), -1) AS n FROM input1")
        workflow.drain()
        assert not workflow.failures()
    assert_rows(workflow.output(), [(-1,), (-1,)])


@pytest.mark.parametrize(
    "steps, reason",
    [
        ([], "at least one step"),
        (["SELECT * FROM input1", ""], "step 2.*no SQL"),
        (
            [
                "SELECT * FROM input1",
                "SELECT linha, count(*) AS n FROM input2 GROUP BY linha",
            ],
            "step 2.*(?i:append)",
        ),
        (
            ["SELECT row_number() OVER (ORDER BY id) AS n FROM input1"],
            "step 1.*NON_TIME_WINDOW",
        ),
        (["SELECT array(id) AS ids FROM input1"], "step 1.*CSV"),
        (["SELECT 1 AS n"], "step 1"),
    ],
)
def test_invalid_chain_fails_fast_without_writing_files(feed, steps, reason):
    with pytest.raises(ValueError, match=reason):
        feed.workflow(steps)
    assert not Path(feed.root).exists()


def test_steps_support_stream_static_joins_and_watermarked_aggregations(spark, feed):
    table(spark, "linha string, name string", [("A", "Alpha")]).createOrReplaceTempView(
        "line_names"
    )
    source_df = (
        feed.inbox.stream()
        .withColumn("at", F.timestamp_seconds("id"))
        .withWatermark("at", "5 seconds")
    )
    steps = [
        "SELECT window.start, linha, count(*) AS n FROM input1 GROUP BY window(at, '10 seconds'), linha",
        "SELECT start, name, n FROM input2 LEFT JOIN line_names USING (linha)",
    ]
    for row_id in (1, 2, 30):
        feed.deliver(row_id)
    window_start = utc("1970-01-01 00:00:00")
    assert_rows(
        Workflow(source_df, steps, feed.root).run().output(),
        [(window_start, "Alpha", 2), (window_start, None, 2)],
    )


def test_progress_reports_input_and_output_row_counts_per_step(feed):
    with feed.workflow(track_progress=True).start(TRIGGER_INTERVAL) as workflow:
        feed.deliver(0)
        workflow.drain()
        workflow.steer("nothing")
        feed.deliver(1)
        workflow.drain()
    expected = [(1, 0, 0, 2, 1), (2, 0, 0, 1, 1), (1, 1, 1, 2, 0), (2, 1, 1, 0, 0)]
    assert_rows(workflow.progress().drop("duration_ms", "captured_at"), expected)
    assert_rows(workflow.output(), [(0, "A", 0)])


def test_step_file_edits_are_hot_reloaded(spark, feed, tmp_path):
    step_file = tmp_path / "steps" / "1.sql"
    step_file.parent.mkdir()
    step_file.write_text("SELECT * FROM input1 WHERE linha = 'A'")
    with feed.workflow(read_step_files(spark, str(step_file.parent))).start(
        TRIGGER_INTERVAL
    ) as workflow:
        editor = StepFolderEditor(workflow, str(step_file.parent))
        step_file.write_text("SELECT * FROM nowhere")
        assert [bool(edit.refusal) for edit in editor.apply_edits()] == [True]
        assert editor.apply_edits() == []
        feed.deliver(0)
        workflow.drain()

        stop_event = threading.Event()
        watcher = threading.Thread(target=editor.follow, args=(stop_event, 0.05))
        watcher.start()
        step_file.write_text("SELECT * FROM input1 WHERE linha = 'B'")
        deadline = time.monotonic() + 60
        while not workflow.generation and time.monotonic() < deadline:
            time.sleep(0.05)
        stop_event.set()
        watcher.join()
        feed.deliver(1)
        workflow.drain()
    assert_rows(workflow.output(), [(0, "A"), (1, "B")])


def test_line_choice_in_steps_folder_applies_to_running_sql(spark, feed, tmp_path):
    folder = tmp_path / "steps"
    defaults = {"line": "A"}
    folder.mkdir()
    (folder / "1.sql").write_text("SELECT * FROM input1 WHERE linha = :line")
    feed.deliver(0)
    with feed.workflow(read_step_files(spark, str(folder), defaults)).start(
        TRIGGER_INTERVAL
    ) as workflow:
        editor = StepFolderEditor(workflow, str(folder), defaults)
        workflow.drain()
        (folder / "1.sql").write_text("SELECT * FROM input1 WHERE lnha = :line")
        assert [bool(edit.refusal) for edit in editor.apply_edits()] == [True]
        choose(spark, str(folder), line="B")
        assert [edit.refusal for edit in editor.apply_edits()] == [None]
        feed.deliver(1)
        workflow.drain()
    assert_rows(workflow.output(), [(0, "A"), (1, "B")])


def write_file_with_age(folder: Path, name: str, text: str, days_old: int) -> None:
    folder.mkdir(exist_ok=True)
    (folder / name).write_bytes(text.encode())
    mtime = time.time() - days_old * 86_400
    os.utime(folder / name, (mtime, mtime))
