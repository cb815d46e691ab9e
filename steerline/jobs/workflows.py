"""Jobs that run, edit, steer, replay and backfill multi-step SQL workflows."""

import logging
from collections.abc import Callable, Iterator, Mapping, Sequence
from datetime import UTC, date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from steerline.analytics.steering import with_arrival_time
from steerline.functions.clock import DAY, HOUR, floor_div, period_no, utc_day
from steerline.functions.text import NUMBER
from steerline.jobs.common import (
    read_file_batches,
    files,
    resolve_output_root,
    read_positions,
)
from steerline.operators.ordered import Timeline, running_totals, split_skewed_blocks
from steerline.plans.by_line import LineArchive
from steerline.plans.history import DailyOutput, preview_edit, sample_lines
from steerline.plans.step_files import choose, read_step_files
from steerline.plans.steps import (
    Step,
    StepValidationError,
    projection_step,
    keep_line,
    run_chain,
)
from steerline.schema import DEFAULT_LINE, MAP_FIELDS, POSITION_FIELDS
from steerline.sources.archive import read_table, stream_table
from steerline.sources.inbox import (
    Inbox,
    compute_split_points,
    split_by_arrival,
    split_at,
)
from steerline.sources.inference import Inference
from steerline.sources.open_csv import OpenCsv
from steerline.sources.result_files import filter_committed_files
from steerline.storage.folders import Location
from steerline.streaming import open_feeds
from steerline.streaming.editing import StepFolderEditor
from steerline.streaming.expiry import ExpiringChain, expire_output
from steerline.streaming.ingest import csv_workflow, json_workflow
from steerline.streaming.job import DEFAULT_INTERVAL, FileSink
from steerline.streaming.steering import SteeredFilter
from steerline.streaming.workflow import Options, Workflow, resolve_initial_steps

_logger = logging.getLogger(__name__)

# Default edit timestamp and the bus line to switch to during archive playback.
EDIT_AT = datetime(2025, 3, 12, tzinfo=UTC)
OTHER_LINE = "417A1"

# Playback input is available immediately, so a short trigger interval avoids idling between micro-batches.
PLAYBACK_INTERVAL = "50 milliseconds"

FAST_STEP = Step(
    "SELECT * FROM input1 WHERE velocidade > :above AND velocidade <= :at_most",
    {"above": 60, "at_most": 150},
)
FAST_OR_STOPPED_STEP = """
SELECT record_id, 'fast' AS kind, codigo, upper(linha) AS linha, velocidade
FROM input2
UNION ALL
SELECT record_id, 'stopped' AS kind, codigo, upper(linha) AS linha, velocidade
FROM input1
-- step 1 has dropped the standing vehicles, so they come from its input
WHERE velocidade = 0
"""

EXTRA_KEY_STEPS = (
    Step(
        "SELECT * FROM input1 WHERE linha = :line OR size(extra) > 0",
        {"line": DEFAULT_LINE},
    ),
    """
    SELECT file_id, record_no, codigo, linha, extra['ignicao'] AS ignicao, extra['sensores'] AS sensores,
           CASE WHEN size(extra) > 0 THEN array_join(array_sort(map_keys(extra)), ',') END AS extra_keys
    FROM input2
    """,
)

# A single malformed value makes a column infer as string, so these steps parse numbers from any column type.
_AS_NUMBER = "CASE WHEN typeof({0}) <> 'string' OR string({0}) RLIKE :number THEN double({0}) END"
CROWDING_STEPS = (
    Step(
        f"SELECT * FROM input1 WHERE linha = :line OR {_AS_NUMBER.format('lotacao')} >= :full",
        {"line": DEFAULT_LINE, "full": 100, "number": NUMBER},
    ),
    Step(
        f"""
        SELECT file_id, line_no, codigo, linha, {_AS_NUMBER.format("velocidade")} AS velocidade, datahora,
               {_AS_NUMBER.format("lotacao")} AS lotacao, typeof(lotacao) AS lotacao_type
        FROM input2
        """,
        {"number": NUMBER},
    ),
)

STANDSTILL_STEPS = (
    Step(
        f"SELECT *, {_AS_NUMBER.format('velocidade')} > 0 AS moving FROM input1",
        {"number": NUMBER},
    ),
    """
    SELECT bigint(file_id) AS file_id, int(line_no) AS line_no, codigo, linha, trajeto,
           date_trunc('MINUTE', modified_at) AS minute_start, NOT moving AS stopped,
           typeof(modified_at) AS time_type, typeof(moving) AS moving_type
    FROM input2
    """,
)

LENIENT_LINE_STEP = Step(
    "SELECT * FROM input1 WHERE upper(trim(linha)) = :line AND velocidade BETWEEN 0 AND 150",
    {"line": DEFAULT_LINE},
)
DISTINCT_COLUMNS_STEP = f"SELECT DISTINCT {', '.join(MAP_FIELDS)} FROM input2"

# Sample user edits: a syntax error, a missing column, and finally a valid query.
TRACED_PROJECTION = projection_step("record_id", ":generation AS generation")
PROJECTION_EDITS = (
    TRACED_PROJECTION.sql.replace("SELECT", "SELEC"),
    TRACED_PROJECTION.sql.replace(", trajeto", ""),
    f"{TRACED_PROJECTION.sql} WHERE velocidade > 0 AND NOT isnan(velocidade)",
)

# Initial SQL files for a steps directory, followed by equivalent revisions. The first revision has a typo.
STEP_FILES = {
    "1/filter.sql": keep_line().sql,
    "2/columns.sql": projection_step("file_id", "datahora").sql,
}
STEP_FILE_EDITS = {
    "1/filter-v2.sql": "SELECT * FROM input1 WHERE lnha IN (:line)",
    "1/filter-v3.sql": "SELECT * FROM input1 WHERE linha IN (:line)",
    "2/columns-v2.sql": f"-- what the map needs\n{STEP_FILES['2/columns.sql']}",
}


def _read_map_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archive columns required by the default workflow."""
    return read_positions(spark, data_dir).select(
        "record_id", "captured_at", *MAP_FIELDS
    )


def _run_on_files(
    workflow_factory: Callable[..., Workflow],
    file_batches: list[DataFrame],
    steps: Sequence[Step | str],
    root: str,
    options: Options,
) -> DataFrame:
    """Run a workflow once after delivering each batch of files and return its output."""
    inbox = Inbox(
        file_batches[0].sparkSession,
        f"{root}/inbox",
        file_batches[0].schema,
        ["file_id", "file_name"],
    )
    workflow = workflow_factory(inbox.stream(), steps, root, options)
    for batch_df in file_batches:
        inbox.deliver(batch_df)
        workflow.run()
    return workflow.output()


def _run_with_deliveries(
    workflow: Workflow, deliveries: Iterator[int], interval: str
) -> Workflow:
    """Run a workflow, waiting for every step to process each batch before delivering the next."""
    with workflow:
        workflow.start(interval).drain()
        for _ in deliveries:
            workflow.drain()
    return workflow


def line_filter_step(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    line: str = DEFAULT_LINE,
    files_per_batch: int = 1,
    interval: str = DEFAULT_INTERVAL,
    single_file: bool = False,
) -> DataFrame:
    """Run only the line filter: read CSV files and write one bus line's well-formed records as CSV.

    Processes ``files_per_batch`` files, oldest first, every ``interval``; 0 processes all pending files at once.
    ``single_file`` writes each batch as one file.
    """
    root = resolve_output_root(spark, out, "line-filter")
    options = Options(
        name="line_filter" if files_per_batch else "line_backlog",
        single_file=single_file,
    )
    if not files_per_batch:
        file_batches = read_file_batches(spark, data_dir, "csv_files")
        filtered_df = _run_on_files(
            csv_workflow, file_batches, [keep_line(line)], root, options
        )
        return filtered_df.select("file_id", *POSITION_FIELDS)
    snapshots_df = read_table(spark, data_dir, "csv_files")
    oldest_first = Timeline(
        [], ["modified_at", "file_name", "file_id"], period_no("modified_at", HOUR)
    )
    numbered_df = running_totals(
        *split_skewed_blocks(snapshots_df, oldest_first), place=F.lit(1)
    )
    inbox = Inbox(spark, f"{root}/inbox", snapshots_df.schema)
    deliveries = inbox.deliver_in_turn(
        numbered_df, floor_div(F.col("place") - 1, files_per_batch)
    )
    workflow = _run_with_deliveries(
        csv_workflow(inbox.stream(), [keep_line(line)], root, options),
        deliveries,
        interval,
    )
    return workflow.output().select("file_id", *POSITION_FIELDS)


def line_filter_catch_up(
    spark: SparkSession, data_dir: str, out: str | None = None, line: str = DEFAULT_LINE
) -> DataFrame:
    """Run the line filter on a backlog without rate limiting, since one file every five seconds would take hours."""
    return line_filter_step(spark, data_dir, out, line, files_per_batch=0)


def run_workflow(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    steps: Sequence[Step | str] | None = None,
) -> DataFrame:
    """Parse JSON snapshots and apply ``steps``, which default to the line filter and the projection."""
    steps = [keep_line(), projection_step("file_id")] if steps is None else steps
    root = resolve_output_root(spark, out, "workflow")
    file_batches = read_file_batches(spark, data_dir, "json_files")
    return _run_on_files(
        json_workflow, file_batches, steps, root, Options(name="snapshots")
    )


def open_json_workflow(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    steps: Sequence[Step | str] = EXTRA_KEY_STEPS,
) -> DataFrame:
    """Process JSON snapshots, preserving all keys. By default, keep one bus line and any record with extra keys."""
    root = resolve_output_root(spark, out, "open-json")
    file_batches = read_file_batches(spark, data_dir, "json_files")
    workflow_factory = partial(
        open_feeds.open_json_workflow, present=files(spark, data_dir, "json_files")
    )
    return _run_on_files(
        workflow_factory, file_batches, steps, root, Options(name="open_json")
    )


def mixed_format_workflow(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    steps: Sequence[Step | str] | None = None,
) -> DataFrame:
    """Process JSON and CSV snapshots in one workflow, deduplicating across formats by earliest arrival."""
    steps = (
        [keep_line(), projection_step("source", "file_id")] if steps is None else steps
    )
    json_df, csv_df = (
        files(spark, data_dir, f"{file_format}_files").filter(
            F.col("file_name").endswith(f".{file_format}")
        )
        for file_format in ("json", "csv")
    )
    root = resolve_output_root(spark, out, "mixed-format")
    file_batches = split_by_arrival(json_df.unionByName(csv_df), "modified_at")
    return _run_on_files(
        open_feeds.mixed_workflow, file_batches, steps, root, Options(name="mixed")
    )


def inferred_csv_workflow(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    steps: Sequence[Step | str] = CROWDING_STEPS,
) -> DataFrame:
    """Process CSV snapshots with an inferred schema. By default, keep one bus line and any full buses."""
    static_df = files(spark, data_dir, "csv_files")
    stream_df = stream_table(spark, data_dir, "csv_files")
    root = resolve_output_root(spark, out, "inferred-csv")
    options = Options(name="inferred")
    return (
        open_feeds.inferred_csv_workflow(
            static_df, stream_df, steps, root, options, ["lotacao"]
        )
        .run()
        .output()
    )


def csv_handoff_workflow(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    steps: Sequence[Step | str] = STANDSTILL_STEPS,
) -> DataFrame:
    """Process quoted result files with CSV between steps, inferring types including timestamps and booleans."""
    static_df = filter_committed_files(files(spark, data_dir, "result_files"))
    stream_df = filter_committed_files(stream_table(spark, data_dir, "result_files"))
    inference = Inference(
        further_types=True, text_columns=("codigo", "linha", "trajeto")
    )
    dialect = OpenCsv(quoted=True, line_end="\n", inference=inference)
    root = resolve_output_root(spark, out, "csv-handoff")
    options = Options(name="handoff", csv_handoff=inference)
    return (
        open_feeds.inferred_csv_workflow(
            static_df, stream_df, steps, root, options, dialect=dialect
        )
        .run()
        .output()
    )


def expire_step_output(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    first_cutoff: date = date(2025, 3, 13),
    second_cutoff: date = date(2025, 3, 11),
) -> DataFrame:
    """Expire both steps' old output while step 2 lags by a day, then resume and return the retained rows."""
    root = resolve_output_root(spark, out, "expire")
    columns = ("record_id", "captured_at", "codigo", "latitude", "longitude")
    chain = ExpiringChain(
        spark, root, [keep_line(), f"SELECT {', '.join(columns)} FROM input2"]
    )
    split_points = [F.lit(EDIT_AT), F.lit(EDIT_AT + timedelta(days=1))]
    before_df, backlog_df, after_df = split_at(
        _read_map_records(spark, data_dir), "captured_at", split_points
    )
    inbox = Inbox(spark, f"{root}/inbox", before_df.schema)

    if not chain.retirements():
        for batch_df, last_step in (
            (before_df, 1 if chain.batches(1) > 1 else 2),
            (backlog_df, 1),
        ):
            chain.through = last_step
            inbox.deliver(batch_df)
            chain.run(inbox.stream())
        expired_counts, undeleted_bytes = expire_output(
            spark, root, {1: first_cutoff, 2: second_cutoff}, grace_s=0
        )
        _logger.info(
            "rows retired per step: %s; bytes left for their owner to delete: %s",
            expired_counts,
            undeleted_bytes,
        )
    chain.through = 2
    inbox.deliver(after_df)
    chain.run(inbox.stream())
    step1_df, step2_df = (
        chain.output(step_no).select(F.lit(step_no).alias("step_no"), *columns)
        for step_no in (1, 2)
    )
    return step1_df.unionByName(step2_df)


def sql_step(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Select fast and stopped vehicles with a two-step workflow in which step 2 also reads step 1's input."""
    source_df = stream_table(spark, data_dir, "bus_positions").select(
        "record_id", "codigo", "linha", "velocidade"
    )
    root = resolve_output_root(spark, out, "sql-step")
    return (
        Workflow(
            source_df, [FAST_STEP, FAST_OR_STOPPED_STEP], root, Options(name="speeds")
        )
        .run()
        .output()
    )


def chained_steps(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Run the default steps as one streaming query, for when live edits and intermediate output are not needed."""
    stream_df = run_chain(
        stream_table(spark, data_dir, "bus_positions"),
        [keep_line(), projection_step("record_id")],
    )
    sink = FileSink(spark, resolve_output_root(spark, out, "fused-chain"))
    sink.start(stream_df, interval=None).awaitTermination()
    return sink.read(stream_df.schema)


def csv_stream_sink(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Stream the archive to CSV files with headers and read it back losslessly."""
    stream_df = stream_table(spark, data_dir, "bus_positions")
    sink = FileSink(spark, resolve_output_root(spark, out, "csv-export"), "csv")
    sink.start(stream_df, interval=None).awaitTermination()
    return sink.read(stream_df.schema)


def steer_workflow(
    spark: SparkSession, data_dir: str, out: str | None = None, line: str = OTHER_LINE
) -> DataFrame:
    """Run on a processing-time trigger, switching to ``line`` for only the middle third of the archive's time range."""
    root = resolve_output_root(spark, out, "steer-workflow")
    first_df, second_df, third_df = split_by_arrival(
        _read_map_records(spark, data_dir), "captured_at", 3
    )
    inbox = Inbox(spark, f"{root}/inbox", first_df.schema)
    steps = resolve_initial_steps(spark, root, [keep_line(), TRACED_PROJECTION])

    inbox.deliver(first_df)
    with Workflow(inbox.stream(), steps, root, Options(name="steered")) as workflow:
        workflow.start(PLAYBACK_INTERVAL).drain()
        for generation, (selected_line, batch_df) in enumerate(
            ((line, second_df), (DEFAULT_LINE, third_df)), 1
        ):
            if workflow.generation < generation:
                workflow.steer(selected_line)
            inbox.deliver(batch_df)
            workflow.drain()
    return workflow.output()


def swap_step_query(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    edits: Sequence[str] = PROJECTION_EDITS,
    edit_at: datetime = EDIT_AT,
) -> DataFrame:
    """Hot-swap the second step's SQL during archive playback, logging and skipping invalid edits."""
    root = resolve_output_root(spark, out, "swap-step")
    before_df, after_df = split_at(
        _read_map_records(spark, data_dir), "captured_at", [F.lit(edit_at)]
    )
    inbox = Inbox(spark, f"{root}/inbox", before_df.schema)
    steps = resolve_initial_steps(spark, root, [keep_line(), TRACED_PROJECTION])

    inbox.deliver(before_df)
    with Workflow(inbox.stream(), steps, root, Options(name="swapped")) as workflow:
        workflow.start(PLAYBACK_INTERVAL).drain()
        current_sql = workflow.steps[1].sql
        for sql in (
            edits[edits.index(current_sql) + 1 :] if current_sql in edits else edits
        ):
            try:
                workflow.swap(2, sql)
            except StepValidationError as error:
                _logger.warning("%s; the old SQL keeps running", error)
        inbox.deliver(after_df)
        workflow.drain()
    return workflow.output()


def replay_history(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    line: str = OTHER_LINE,
    edit_at: datetime = EDIT_AT,
) -> DataFrame:
    """Switch a running workflow to another bus line, reprocess its full history, and resume streaming."""
    root = resolve_output_root(spark, out, "replay")
    before_df, after_df = split_at(
        _read_map_records(spark, data_dir), "captured_at", [F.lit(edit_at)]
    )
    inbox = Inbox(spark, f"{root}/inbox", before_df.schema)
    steps = [
        keep_line(),
        projection_step("record_id", ":generation AS generation", "captured_at"),
    ]

    inbox.deliver(before_df)
    with Workflow(
        inbox.stream(),
        resolve_initial_steps(spark, root, steps),
        root,
        Options(name="replayed"),
    ) as workflow:
        workflow.start(PLAYBACK_INTERVAL).drain()
        if not workflow.generation:
            workflow.replay(1, line=line)
        inbox.deliver(after_df)
        workflow.drain()
    return workflow.output()


def step_progress(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Return input and output row counts for both steps, playing back the archive as one batch per day."""
    root = resolve_output_root(spark, out, "step-progress")
    positions_df = _read_map_records(spark, data_dir)
    inbox = Inbox(spark, f"{root}/inbox", positions_df.schema)
    options = Options(name="counted", track_progress=True)
    workflow = Workflow(inbox.stream(), [keep_line(), projection_step()], root, options)
    _run_with_deliveries(
        workflow,
        inbox.deliver_in_turn(positions_df, period_no("captured_at", DAY)),
        PLAYBACK_INTERVAL,
    )
    # A step with no input rows has no event time, so use the first step's day for the same batch.
    day = utc_day(F.max("captured_at").over(Window.partitionBy("batch_no")))
    return workflow.progress().select(
        "step_no", "batch_no", day.alias("day"), "rows_in", "rows_out", "duration_ms"
    )


def steer_line(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Filter each feed by the line selected as of each snapshot's arrival, while users keep changing the selection."""
    root = resolve_output_root(spark, out, "steer-line")
    log_df = read_table(spark, data_dir, "snapshot_log")
    step = SteeredFilter(spark, root)
    positions_df = with_arrival_time(read_positions(spark, data_dir), log_df).select(
        *step.columns
    )
    split_points = compute_split_points(log_df, "arrived_at", 2)
    inbox = Inbox(spark, f"{root}/inbox", positions_df.schema)
    choice_batches = split_at(
        read_table(spark, data_dir, "line_choices"), "chosen_at", split_points
    )

    query = step.start(inbox.stream(), PLAYBACK_INTERVAL)
    try:
        for choices_df, batch_df in zip(
            choice_batches, split_at(positions_df, "arrived_at", split_points)
        ):
            step.choices.add(choices_df)
            inbox.deliver(batch_df)
            query.processAllAvailable()
    finally:
        query.stop()
    return step.result()


def edit_running_workflow(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    line: str = OTHER_LINE,
    step_files: Mapping[str, str] = STEP_FILES,
    edits: Mapping[str, str] = STEP_FILE_EDITS,
) -> DataFrame:
    """Run a directory of SQL files on CSV snapshots with a processing-time trigger, hot-reloading edits.

    The workflow switches to ``line`` after the first third of the snapshots. Edits are saved while the rest
    are in flight and take effect at the next micro-batch, without data loss or duplicates.
    """
    root = resolve_output_root(spark, out, "edit-running")
    steps_dir = Location(spark, f"{root}/steps")
    defaults = {"line": DEFAULT_LINE}

    def write_if_absent(path: str, sql: str) -> None:
        if not (steps_dir / path).exists():
            (steps_dir / path).publish_text(sql)

    for path, sql in step_files.items():
        write_if_absent(path, sql)
    first_df, *remaining_batches = read_file_batches(spark, data_dir, "csv_files", 3)
    inbox = Inbox(spark, f"{root}/inbox", first_df.schema)

    inbox.deliver(first_df)
    steps = resolve_initial_steps(
        spark, root, read_step_files(spark, steps_dir.path, defaults)
    )
    with csv_workflow(inbox.stream(), steps, root, Options(name="edited")) as workflow:
        editor = StepFolderEditor(workflow, steps_dir.path, defaults)
        workflow.start(PLAYBACK_INTERVAL).drain()
        choose(spark, steps_dir.path, line=line)
        editor.apply_edits()
        for batch_df in remaining_batches:
            inbox.deliver(batch_df)
        for path, sql in edits.items():
            write_if_absent(path, sql)
            editor.apply_edits()
        workflow.drain()
    return workflow.output()


def backfill_days(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    line: str = OTHER_LINE,
    date_range: tuple[date, date] = (date(2025, 3, 11), date(2025, 3, 12)),
) -> DataFrame:
    """Write the default workflow's output partitioned by day, then backfill ``date_range`` twice with ``line``."""
    output = DailyOutput(spark, resolve_output_root(spark, out, "backfill"))
    positions_df = read_positions(spark, data_dir)
    steps = [keep_line(), projection_step("record_id", "day")]
    output.backfill(positions_df, steps)
    for _ in range(2):
        output.backfill(positions_df, steps, {"line": line}, date_range)
    return output.read()


def edit_preview_diff(
    spark: SparkSession,
    data_dir: str,
    edited_steps: Sequence[Step | str] = (LENIENT_LINE_STEP, DISTINCT_COLUMNS_STEP),
) -> DataFrame:
    """Diff the output of the default workflow and ``edited_steps`` over the full history."""
    return preview_edit(
        read_positions(spark, data_dir), [keep_line(), projection_step()], edited_steps
    )


def preview_sample(
    spark: SparkSession, data_dir: str, size: int = 50, seed: int = 0
) -> DataFrame:
    """Return a small, deterministic sample of each bus line for previewing a step's SQL."""
    positions_df = read_positions(spark, data_dir).select(
        "record_id", "linha", "codigo", "captured_at", "velocidade"
    )
    return sample_lines(positions_df, size, seed)


def split_by_line(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write the archive partitioned by bus line and day, and return summary counts."""
    archive = LineArchive(spark, resolve_output_root(spark, out, "by-line"))
    archive.write(read_positions(spark, data_dir))
    return archive.summary()
