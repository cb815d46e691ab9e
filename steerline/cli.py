"""The command line: run and steer a workflow, ask where a line is, or run one job on an archive."""

import argparse
import importlib
import inspect
import logging
import pkgutil
import signal
import sys
import threading
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from steerline import jobs
from steerline.analytics import current
from steerline.plans.step_files import choose, read_step_files
from steerline.plans.steps import VIEW_PREFIX
from steerline.schema import DEFAULT_LINE
from steerline.session import build_session
from steerline.sources.folders import read_files, read_listed_files, stream_files
from steerline.sources.inference import Inference
from steerline.sources.open_csv import OpenCsv
from steerline.streaming.archiving import InboxLoader
from steerline.streaming.editing import StepFolderEditor
from steerline.streaming.ingest import csv_workflow, json_workflow
from steerline.streaming.job import DEFAULT_INTERVAL, list_latest_batch_files
from steerline.streaming.open_feeds import (
    inferred_csv_workflow,
    mixed_workflow,
    open_json_workflow,
)
from steerline.streaming.workflow import Options

# Maps each input format to its file glob and streaming workflow factory.
_FORMATS = {
    "json": ("*.json", json_workflow),
    "csv": ("*.csv", csv_workflow),
    "any-json": ("*.json", open_json_workflow),
    "any-csv": ("*.csv", inferred_csv_workflow),
    "mixed": ("*.{json,csv}", mixed_workflow),
}


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in ``steerline.jobs`` whose first parameters are ``spark`` and ``data_dir``."""
    jobs_by_name = {}
    for module_info in pkgutil.iter_modules(jobs.__path__):
        module = importlib.import_module(f"{jobs.__name__}.{module_info.name}")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            has_job_signature = list(inspect.signature(function).parameters)[:2] == [
                "spark",
                "data_dir",
            ]
            if (
                has_job_signature
                and function.__module__ == module.__name__
                and not name.startswith("_")
            ):
                jobs_by_name[name] = function
    return jobs_by_name


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    params = {"line": args.line} | dict(args.param)
    pattern, workflow_factory = _FORMATS[args.format]
    inference = Inference(args.further_types)
    if workflow_factory is inferred_csv_workflow:
        dialect = OpenCsv(args.quoted, inference=inference)
        workflow_factory = partial(
            workflow_factory,
            read_files(spark, args.input, pattern, args.feed),
            dialect=dialect,
        )
    elif workflow_factory is open_json_workflow:
        workflow_factory = partial(
            workflow_factory, present=read_files(spark, args.input, pattern, args.feed)
        )
    files = stream_files(
        spark, args.input, pattern, args.feed, args.files_per_batch or None
    )
    options = Options(
        view_prefix=args.view_prefix,
        single_file=args.single_file,
        track_progress=args.track_progress,
        csv_handoff=inference if args.csv_handoff else None,
    )
    steps = read_step_files(spark, args.steps, params)
    with workflow_factory(
        files, None if args.replay_from else steps, args.out, options
    ) as workflow:
        if args.replay_from:
            workflow.replay_steps(args.replay_from, steps[args.replay_from - 1 :])
        print(f"output: {workflow.sink(len(workflow.steps)).path}", flush=True)
        if args.once:
            workflow.run()
            return
        stop_event = _create_stop_event()
        StepFolderEditor(workflow.start(args.interval), args.steps, params).follow(
            stop_event
        )


def _create_stop_event() -> threading.Event:
    stop_event = threading.Event()
    for signum in (signal.SIGINT, signal.SIGTERM):
        signal.signal(signum, lambda *_: stop_event.set())
    return stop_event


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    loader = InboxLoader(spark, args.inbox, args.out, args.archive)
    if args.once:
        loader.run(loader.stream())
        return
    stop_event = _create_stop_event()
    query = loader.start(loader.stream(), args.interval)
    while not query.awaitTermination(1):
        if stop_event.is_set():
            query.stop()


def _steer(spark: SparkSession, args: argparse.Namespace) -> None:
    choose(spark, args.steps, line=args.line)


def _save_or_show(df: DataFrame, args: argparse.Namespace) -> None:
    if args.save:
        df.write.parquet(args.save)
    else:
        df.show(args.show, truncate=80)


def _locate(spark: SparkSession, args: argparse.Namespace) -> None:
    _save_or_show(
        current.locate_line(
            read_files(spark, args.input, "*.json", args.feed), args.line
        ),
        args,
    )


def _markers(spark: SparkSession, args: argparse.Namespace) -> None:
    batch_files = list_latest_batch_files(spark, args.results)
    if batch_files is None:
        _save_or_show(
            current.get_latest_markers(
                read_files(spark, args.results, feed_id=0), args.line
            ),
            args,
        )
    else:
        _save_or_show(
            current.get_line_markers(read_listed_files(spark, batch_files), args.line),
            args,
        )


def _instant(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _day_range(text: str) -> tuple[date, date]:
    start, _, end = text.partition("..")
    return date.fromisoformat(start), date.fromisoformat(end or start)


_SETTING_PARSERS = {
    str: str,
    str | None: str,
    int: int,
    bool: lambda text: text.lower() in ("1", "true", "yes"),
    date: date.fromisoformat,
    datetime: _instant,
    tuple[date, date]: _day_range,
}


def _job(spark: SparkSession, args: argparse.Namespace) -> None:
    job = discover_jobs()[args.name]
    job_params = list(inspect.signature(job).parameters.values())[2:]
    parsers = {
        param.name: _SETTING_PARSERS.get(param.annotation) for param in job_params
    }
    settings = {}
    for name, text in args.set:
        if not parsers.get(name):
            supported_settings = ", ".join(filter(parsers.get, parsers)) or "none"
            raise ValueError(
                f"{args.name} has no setting {name}; its settings are: {supported_settings}"
            )
        settings[name] = parsers[name](text)
    _save_or_show(job(spark, args.data_dir, **settings), args)


def _assignment(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text} is not NAME=VALUE")
    return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="steerline", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, if spark-submit has not set one"
    )
    commands = parser.add_subparsers(required=True, dest="command")
    key_value_kwargs = {
        "action": "append",
        "type": _assignment,
        "default": [],
        "metavar": "NAME=VALUE",
    }

    line_args = argparse.ArgumentParser(add_help=False)
    line_args.add_argument(
        "--line", default=DEFAULT_LINE, help="the line to keep; steps see it as :line"
    )
    input_args = argparse.ArgumentParser(add_help=False)
    input_args.add_argument(
        "input", help="a folder with one numbered folder of snapshot files per feed"
    )
    input_args.add_argument(
        "--feed", type=int, help="the input folder itself holds the files, of this feed"
    )
    output_args = argparse.ArgumentParser(add_help=False)
    output_args.add_argument(
        "--save",
        help="write the result to this new Parquet folder instead of showing it",
    )
    output_args.add_argument(
        "--show", type=int, default=20, help="the number of rows to show"
    )

    run = commands.add_parser(
        "run",
        parents=[input_args, line_args],
        help="run a folder of SQL steps, applying edits live",
    )
    run.add_argument("steps", help="a folder of numbered .sql files")
    run.add_argument(
        "out", help="the folder for outputs and progress; use it again to resume"
    )
    run.add_argument(
        "--format", choices=_FORMATS, default="json", help="the format of the snapshots"
    )
    run.add_argument(
        "--quoted",
        action="store_true",
        help="with any-csv, fields may stand in double quotes",
    )
    run.add_argument(
        "--further-types", action="store_true", help="infer timestamps and booleans too"
    )
    run.add_argument(
        "--csv-handoff",
        action="store_true",
        help="steps share only CSV, and infer its types",
    )
    run.add_argument("--param", **key_value_kwargs, help="a text value for :NAME")
    run.add_argument(
        "--interval",
        default=DEFAULT_INTERVAL,
        help="how often each step looks for input",
    )
    run.add_argument(
        "--files-per-batch", type=int, default=1, help="0 takes all that are waiting"
    )
    run.add_argument(
        "--single-file", action="store_true", help="write one file per batch"
    )
    run.add_argument(
        "--view-prefix", default=VIEW_PREFIX, help="step k reads the view <prefix><k>"
    )
    run.add_argument(
        "--track-progress",
        action="store_true",
        help="store rows in and out per step and batch",
    )
    run.add_argument(
        "--replay-from",
        type=int,
        metavar="STEP",
        help="recompute from this step over all history",
    )
    run.add_argument(
        "--once", action="store_true", help="handle the waiting files, then stop"
    )
    run.set_defaults(action=_run)

    load = commands.add_parser(
        "load", help="load an inbox of JSON snapshots into a table, each once"
    )
    load.add_argument(
        "inbox", help="a folder with one numbered folder of snapshot files per feed"
    )
    load.add_argument(
        "out", help="the folder for the records and progress; use it again to resume"
    )
    load.add_argument("--archive", help="move consumed files to this folder")
    load.add_argument(
        "--interval", default=DEFAULT_INTERVAL, help="how often to look for files"
    )
    load.add_argument(
        "--once", action="store_true", help="handle the waiting files, then stop"
    )
    load.set_defaults(action=_load)

    steer = commands.add_parser(
        "steer", help="change the line of the workflow that runs a folder of steps"
    )
    steer.add_argument(
        "steps",
        help="the folder of steps; the choice is stored in it and overrides --line",
    )
    steer.add_argument("line", help="the line to keep from now on")
    steer.set_defaults(action=_steer)

    locate = commands.add_parser(
        "locate",
        parents=[input_args, line_args, output_args],
        help="where a line's buses are now",
    )
    locate.set_defaults(action=_locate)

    markers = commands.add_parser(
        "markers",
        parents=[line_args, output_args],
        help="markers from the newest committed batch",
    )
    markers.add_argument(
        "results", help="the output folder of a workflow, or a folder of result files"
    )
    markers.set_defaults(action=_markers)

    job = commands.add_parser(
        "job", parents=[output_args], help="run one job on a folder of archive tables"
    )
    job.add_argument(
        "name",
        choices=sorted(discover_jobs()),
        metavar="name",
        help="one of: %(choices)s",
    )
    job.add_argument("data_dir", help="the folder of Parquet tables")
    job.add_argument(
        "--set",
        **key_value_kwargs,
        help="an argument of the job, such as out, line or train_before",
    )
    job.set_defaults(action=_job)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("steerline").setLevel(logging.INFO)
    try:
        args.action(build_session(args.master), args)
    except (ValueError, FileNotFoundError) as error:
        print(f"steerline: {error}", file=sys.stderr)
        return 1
    return 0
