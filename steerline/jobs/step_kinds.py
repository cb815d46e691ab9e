"""Workflows with stateful steps: windows, joins, running totals, set operations and rankings."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from steerline.analytics.steering import with_arrival_time
from steerline.functions.clock import HOUR, period_start, utc_day
from steerline.jobs.common import resolve_output_root, read_positions
from steerline.jobs.workflows import EDIT_AT, FAST_STEP, PLAYBACK_INTERVAL
from steerline.operators.skew import salted_join
from steerline.plans.steps import Snapshots, Step, StepValidationError, Watermark
from steerline.sources.archive import read_table
from steerline.sources.inbox import Inbox, split_at
from steerline.storage.folders import materialize
from steerline.storage.tables import VersionedTable
from steerline.streaming.workflow import Options, Workflow, resolve_initial_steps

_logger = logging.getLogger(__name__)

# Timestamps at which the archive is split into batches for replay.
WAVE_STARTS = tuple(
    datetime(2025, 3, day, 11, 10, tzinfo=UTC) for day in (10, 11, 12, 13)
)

SANE_SPEED_STEP = "SELECT * FROM input1 WHERE velocidade BETWEEN 0 AND 150"
SPEED_WINDOWS_SQL = """
SELECT linha, window.start AS window_start, count(*) AS n_records, avg(velocidade) AS mean_speed
FROM input2
GROUP BY linha, window(captured_at, '5 minutes')
"""
FAST_HOURS_SQL = """
SELECT linha, window.start AS hour_start, count(*) AS n_records, max(velocidade) AS max_speed,
       count_if(velocidade > 60) AS n_fast
FROM input2
GROUP BY linha, window(captured_at, '1 hour')
"""
# Sample edits: one adds a grouping key, which is incompatible with open window state; one only changes a threshold.
FAST_HOURS_EDITS = (
    FAST_HOURS_SQL.replace("BY linha", "BY linha, sentido"),
    FAST_HOURS_SQL.replace("> 60", "> 40"),
)

# Time buckets in the join key reduce skew by spreading a busy vehicle across tasks, and avoid comparing an alert
# with all of that vehicle's other buffered rows.
AROUND_ALERTS_SQL = """
WITH alert AS (
    SELECT record_id, codigo, captured_at,
           explode(sequence((unix_seconds(captured_at) - :bound) div (2 * :bound + 1),
                            (unix_seconds(captured_at) + :bound) div (2 * :bound + 1))) AS slot
    FROM input2
)
SELECT alert.record_id AS alert_id,
       near.record_id, near.captured_at, near.codigo, near.latitude, near.longitude, near.velocidade
FROM alert JOIN input1 AS near
  ON near.codigo = alert.codigo AND unix_seconds(near.captured_at) div (2 * :bound + 1) = alert.slot
 AND near.record_id <> alert.record_id
 AND near.captured_at >= alert.captured_at - make_dt_interval(0, 0, 0, :bound)
 AND near.captured_at <= alert.captured_at + make_dt_interval(0, 0, 0, :bound)
"""

FLEET_BY_LINE_STEPS = (
    """
    -- @key codigo
    SELECT codigo, count(*) AS n_records, max_by(linha, (captured_at, record_id)) AS linha,
           max(captured_at) AS captured_at
    FROM input1 WHERE codigo IS NOT NULL GROUP BY codigo
    """,
    """
    -- @key linha
    SELECT linha, count(*) AS n_vehicles, sum(n_records) AS n_records, max(captured_at) AS last_seen
    FROM input2 GROUP BY linha
    """,
    "SELECT * FROM input3 WHERE n_vehicles >= 2",
)

CHOSEN_AND_RUNNING_STEPS = (
    """
    -- @key feed_id, hour_start, linha
    -- @sets
    SELECT 'either' AS kind, * FROM (SELECT * FROM choices UNION SELECT * FROM input1)
    UNION ALL
    SELECT 'both', * FROM (SELECT * FROM choices INTERSECT SELECT * FROM input1)
    UNION ALL
    SELECT 'chosen_only', * FROM (SELECT * FROM choices EXCEPT SELECT * FROM input1)
    """,
    "SELECT * FROM input2 WHERE linha IS NOT NULL",
)

BUSIEST_LINES_STEPS = (
    Step(
        """
        SELECT codigo, linha, velocidade
        FROM (SELECT *, row_number() OVER (PARTITION BY codigo ORDER BY datahora DESC NULLS LAST, record_id) AS age
              FROM input1 WHERE codigo IS NOT NULL)
        WHERE age = 1
        """,
        snapshots=Snapshots("snapshot_id", "snapshot_size"),
    ),
    Step(
        """
        WITH counted AS (
            SELECT snapshot_id, linha, grouping(linha) = 1 AS is_total,
                   count(*) AS n_vehicles, count_if(velocidade = 0) AS n_stopped
            FROM input2 GROUP BY snapshot_id, ROLLUP(linha)
        ), ranked AS (
            SELECT *, if(is_total, 0, row_number() OVER (
                PARTITION BY snapshot_id, is_total ORDER BY n_vehicles DESC, linha NULLS LAST)) AS place
            FROM counted
        )
        SELECT snapshot_id, place, linha, n_vehicles, n_stopped, :generation AS generation
        FROM ranked WHERE place <= :places
        """,
        {"places": 3},
        snapshots=Snapshots("snapshot_id"),
    ),
)

TIDY_LINES_STEP = Step(
    """
    SELECT codigo, tidy_line(linha) AS linha, latitude, longitude
    FROM input1
    WHERE codigo IS NOT NULL AND linha IS NOT NULL
      AND abs(latitude) <= 90 AND abs(longitude) <= 180 AND (latitude <> 0 OR longitude <> 0)
    """,
    snapshots=Snapshots("snapshot_id", "snapshot_size"),
    functions={"tidy_line": "steerline.functions.spacing:stripped"},
)
MEDIAN_GAP_STEP = Step(
    """
    SELECT snapshot_id, :generation AS generation, summary.n AS n_gaps, summary.median AS median_gap_m
    FROM (SELECT snapshot_id, summarise(gap_m) AS summary
          FROM gaps(TABLE(input2) PARTITION BY snapshot_id) GROUP BY snapshot_id)
    """,
    snapshots=Snapshots("snapshot_id"),
    functions={
        "gaps": "steerline.functions.spacing:Gaps",
        "summarise": "steerline.functions.spacing:count_and_median",
    },
)
# Sample edits: one calls an undeclared UDF; one declares a different implementation of the UDF.
TIDY_LINES_EDITS = (
    TIDY_LINES_STEP.sql.replace("tidy_line", "tidy_upper"),
    replace(
        TIDY_LINES_STEP,
        functions={"tidy_line": "steerline.functions.spacing:stripped_upper"},
    ),
)


def _try_edits(workflow: Workflow, step_no: int, edits: Sequence[Step | str]) -> None:
    """Apply edits to a running step, unless an earlier run already did. Edits that fail validation are logged."""
    for edit in () if workflow.generation else edits:
        try:
            workflow.swap(step_no, edit)
        except StepValidationError as error:
            _logger.warning("%s; the old SQL keeps running", error)


def _collect_run_outputs(
    inbox: Inbox,
    batches: Sequence[DataFrame],
    open_workflow: Callable[[], Workflow],
    root: str,
) -> DataFrame:
    """Reopen and run the workflow for each batch, and return its output after each run, tagged with ``run_no``."""
    run_outputs = VersionedTable(inbox.spark, f"{root}/standings")
    for run_no, batch in enumerate(batches, 1):
        inbox.deliver(batch)
        run_outputs.append(
            open_workflow().run().output().select(F.lit(run_no).alias("run_no"), "*"),
            batch_id=run_no,
        )
    return run_outputs.read()


def _split_snapshots_at(records: DataFrame, cutoff: datetime) -> list[DataFrame]:
    """Add ``snapshot_size`` and split the records into snapshots that began before ``cutoff`` and the rest."""
    sizes = records.groupBy("snapshot_id").agg(
        F.count("*").alias("snapshot_size"), F.min("captured_at").alias("began")
    )
    with_sizes = salted_join(
        records,
        materialize(sizes, "sizes"),
        ["snapshot_id"],
        "snapshot_size",
        F.col("record_id"),
    )
    return [
        batch.select(*records.columns, "snapshot_size")
        for batch in split_at(with_sizes, "began", [F.lit(cutoff)])
    ]


def windowed_step_workflow(
    spark: SparkSession, data_dir: str, out: str | None = None, delay: str = "2 minutes"
) -> DataFrame:
    """Compute each line's mean speed in five-minute tumbling windows, with ``delay`` as the watermark delay.

    The archive is replayed in batches, with a restart after the second. Late records are stored separately and their
    count is logged. Closed windows are read from the step's output and open ones from its checkpointed state.
    """
    root = resolve_output_root(spark, out, "windowed-step")
    snapshot_log = read_table(spark, data_dir, "snapshot_log")
    records = read_positions(spark, data_dir).select(
        "record_id", "snapshot_id", "linha", "captured_at", "velocidade"
    )
    records_with_arrival = with_arrival_time(records, snapshot_log).drop("snapshot_id")
    inbox = Inbox(spark, f"{root}/inbox", records_with_arrival.schema)
    steps = [
        SANE_SPEED_STEP,
        Step(SPEED_WINDOWS_SQL, watermarks=[Watermark("captured_at", delay)]),
    ]
    options = Options(name="windowed")

    workflow = Workflow(inbox.stream(), steps, root, options)
    for batch_no, batch in enumerate(
        split_at(records_with_arrival, "arrived_at", list(map(F.lit, WAVE_STARTS))), 1
    ):
        inbox.deliver(batch)
        workflow.run()
        if batch_no == 2:
            workflow = Workflow(inbox.stream(), None, root, options)

    _logger.warning(
        "%d records came after their window had closed", workflow.late_rows(2).count()
    )
    open_windows = workflow.open_groups(2).select(
        "linha", "window.start", "count", F.col("sum") / F.col("count_2")
    )
    return (
        workflow.output()
        .withColumn("closed", F.lit(True))
        .union(open_windows.withColumn("closed", F.lit(False)))
    )


def swap_stateful_step(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    edits: Sequence[str] = FAST_HOURS_EDITS,
    edit_at: datetime = datetime(2025, 3, 12, 11, 5, tzinfo=UTC),
) -> DataFrame:
    """Compute hourly totals per line with a step that is hot-swapped mid-window and keeps its aggregation state."""
    root = resolve_output_root(spark, out, "swap-stateful")
    records = read_positions(spark, data_dir).select(
        "record_id", "linha", "sentido", "captured_at", "velocidade"
    )
    before_edit, after_edit = split_at(records, "captured_at", [F.lit(edit_at)])
    inbox = Inbox(spark, f"{root}/inbox", records.schema)
    hourly_step = Step(
        FAST_HOURS_SQL, watermarks=[Watermark("captured_at", "2 minutes")]
    )
    steps = resolve_initial_steps(spark, root, [SANE_SPEED_STEP, hourly_step])

    inbox.deliver(before_edit)
    with Workflow(inbox.stream(), steps, root, Options(name="fast_hours")) as workflow:
        workflow.start(PLAYBACK_INTERVAL).drain()
        _try_edits(workflow, 2, edits)
        inbox.deliver(after_edit)
        workflow.drain()
    return workflow.output().union(
        workflow.open_groups(2).select(
            "linha", "window.start", "count", "max", "count_2"
        )
    )


def step_join_workflow(
    spark: SparkSession, data_dir: str, out: str | None = None, bound_s: int = 120
) -> DataFrame:
    """Join each speeding alert to the same vehicle's other records up to ``bound_s`` seconds before or after it.

    Records may be up to two hours out of order. The workflow is stopped and resumed after each third of the input.
    """
    root = resolve_output_root(spark, out, "step-join")
    columns = ("codigo", "latitude", "longitude", "velocidade")
    records = read_positions(spark, data_dir).select(
        "record_id", "captured_at", *columns
    )
    cutoffs = (
        records.agg(
            F.percentile_approx(F.unix_micros("captured_at"), [1 / 3, 2 / 3])
        ).first()[0]
        or []
    )
    inbox = Inbox(spark, f"{root}/inbox", records.schema)
    # A row exactly on the watermark counts as late, so the delay slightly exceeds the maximum expected lateness.
    watermarks = [
        Watermark("captured_at", "2 hours 1 second", view)
        for view in ("input1", "input2")
    ]
    steps = [
        FAST_STEP,
        Step(
            AROUND_ALERTS_SQL, {"bound": bound_s}, watermarks, within=":bound seconds"
        ),
    ]

    for batch in split_at(
        records,
        "captured_at",
        [F.timestamp_micros(F.lit(cutoff)) for cutoff in cutoffs],
    ):
        inbox.deliver(batch)
        workflow = Workflow(inbox.stream(), steps, root, Options(name="alerts")).run()
    return workflow.output()


def running_totals_workflow(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    steps: Sequence[Step | str] = FLEET_BY_LINE_STEPS,
    first_day: date = date(2025, 3, 11),
) -> DataFrame:
    """Run chained aggregations with no time bound; by default, the fleet size of each line with at least two vehicles.

    The first run processes ``first_day`` and the second all other days, including earlier ones. The result contains
    the output after each run.
    """
    root = resolve_output_root(spark, out, "running-totals")
    is_first_day = utc_day("captured_at") == first_day
    records = read_positions(spark, data_dir)
    inbox = Inbox(spark, f"{root}/inbox", records.schema)
    batches = [records.filter(is_first_day), records.filter(~is_first_day)]
    return _collect_run_outputs(
        inbox,
        batches,
        lambda: Workflow(inbox.stream(), steps, root, Options(name="totals")),
        root,
    )


def set_operation_workflow(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    steps: Sequence[Step | str] = CHOSEN_AND_RUNNING_STEPS,
    second_run_from: datetime = EDIT_AT,
) -> DataFrame:
    """Compare active lines (``input1``) with the lines users chose (``choices``), per feed and hour.

    The first run processes all choices and the earlier records. The second processes the later records and retracts
    the ``chosen_only`` rows that now have a matching vehicle. The result contains the output after each run.
    """
    root = resolve_output_root(spark, out, "set-operations")
    choices = read_table(spark, data_dir, "line_choices")
    records = read_positions(spark, data_dir).select(
        "record_id", "feed_id", "captured_at", "linha"
    )
    inbox = Inbox(spark, f"{root}/inbox", records.schema)
    choices_inbox = Inbox(spark, f"{root}/choices", choices.schema)

    def bucket_by_hour(stream: DataFrame, time_column: str) -> DataFrame:
        return stream.select(
            "feed_id", period_start(time_column, HOUR).alias("hour_start"), "linha"
        )

    def open_workflow() -> Workflow:
        extra_sources = {"choices": bucket_by_hour(choices_inbox.stream(), "chosen_at")}
        return Workflow(
            bucket_by_hour(inbox.stream(), "captured_at"),
            steps,
            root,
            Options(name="sets"),
            sources=extra_sources,
        )

    choices_inbox.deliver(choices)
    return _collect_run_outputs(
        inbox,
        split_at(records, "captured_at", [F.lit(second_run_from)]),
        open_workflow,
        root,
    )


def snapshot_sql_workflow(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    top_n: int = 5,
    edit_at: datetime = EDIT_AT,
) -> DataFrame:
    """Compute each snapshot's fleet totals and busiest lines: the top three, then ``top_n`` after a hot swap."""
    root = resolve_output_root(spark, out, "snapshot-sql")
    columns = ("codigo", "linha", "velocidade", "datahora")
    records = read_positions(spark, data_dir).select(
        "record_id", "snapshot_id", "captured_at", *columns
    )
    before_edit, after_edit = _split_snapshots_at(records, edit_at)
    inbox = Inbox(spark, f"{root}/inbox", before_edit.schema)
    steps = resolve_initial_steps(spark, root, BUSIEST_LINES_STEPS)
    options = Options(name="ranked")

    inbox.deliver(before_edit)
    with Workflow(inbox.stream(), steps, root, options) as workflow:
        workflow.start(PLAYBACK_INTERVAL).drain()
        if not workflow.generation:
            workflow.swap(2, places=top_n)
        inbox.deliver(after_edit)
        workflow.drain()
    return Workflow(inbox.stream(), None, root, options).run().output()


def user_function_workflow(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    edits: Sequence[Step | str] = TIDY_LINES_EDITS,
    edit_at: datetime = EDIT_AT,
) -> DataFrame:
    """Compute each snapshot's median gap between vehicles on the same line, using a scalar UDF, a UDTF and a UDAF.

    The scalar UDF is hot-swapped. The workflow is then stopped and resumed using only the state under its root.
    """
    root = resolve_output_root(spark, out, "user-functions")
    columns = ("codigo", "linha", "latitude", "longitude")
    records = read_positions(spark, data_dir).select(
        "record_id", "snapshot_id", "captured_at", *columns
    )
    before_edit, after_edit = _split_snapshots_at(records, edit_at)
    inbox = Inbox(spark, f"{root}/inbox", before_edit.schema)
    steps = resolve_initial_steps(spark, root, [TIDY_LINES_STEP, MEDIAN_GAP_STEP])
    options = Options(name="gaps")

    inbox.deliver(before_edit)
    with Workflow(inbox.stream(), steps, root, options) as workflow:
        workflow.start(PLAYBACK_INTERVAL).drain()
        _try_edits(workflow, 1, edits)
    inbox.deliver(after_edit)
    return Workflow(inbox.stream(), None, root, options).run().output()
