"""A pipeline of SQL steps that run as streaming queries and can be edited at runtime."""

import threading
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from steerline.plans.steps import (
    VIEW_PREFIX,
    StepBinding,
    Step,
    StepValidationError,
    ParamValue,
    as_steps,
)
from steerline.sources.admission import file_stream_options
from steerline.sources.inference import Inference, as_schema, text_schema, cast_columns
from steerline.storage.folders import CommitLog, Location
from steerline.streaming import changes, state
from steerline.streaming.job import DEFAULT_INTERVAL, FileSink
from steerline.streaming.kinds import joining, resolve_step_kind, watermarked
from steerline.streaming.kinds.base import Deployment, StepSignature
from steerline.streaming.progress import ROWS_IN, ProgressLog, counted
from steerline.streaming.trial import find_swap_incompatibility, try_steps

StartQuery = Callable[[str | None], StreamingQuery]


@dataclass(frozen=True)
class Options:
    """Naming and storage options for a workflow.

    Intermediate output is Parquet, which preserves types and supports column pruning; only the last step writes
    ``output_format``. With ``single_file``, each batch is one file that downstream steps process as its own batch.
    ``track_progress`` counts input and output rows, which prevents filter pushdown.

    With ``csv_handoff``, steps exchange data only through CSV files. When a step first starts, it infers its input
    schema from all files committed so far and reuses that schema for later files.

    ``buckets`` is the number of buckets in which a keyed step stores its rows; a batch reads only those that
    contain its keys. The bucket count is fixed when the workflow is first opened.
    """

    name: str = "workflow"
    view_prefix: str = VIEW_PREFIX
    output_format: str = "csv"
    output_options: Mapping[str, str] = field(default_factory=dict)
    single_file: bool = False
    track_progress: bool = False
    csv_handoff: Inference | None = None
    buckets: int = 8


@dataclass(frozen=True)
class _Stage:
    """A deployed step, with the generation that last restarted it and the generation that created its output."""

    step: Step
    footprint: StepSignature
    generation: int = 0
    output_generation: int = 0
    input_types: Mapping[str, str] | None = None

    def to_json(self) -> dict:
        signature = vars(self.footprint) | {"schema": self.footprint.schema.jsonValue()}
        return vars(self) | {"step": self.step.to_json(), "footprint": signature}

    @classmethod
    def from_json(cls, data: dict, view_prefix: str) -> "_Stage":
        input_views = [
            f"{view_prefix}{view}" if isinstance(view, int) else view
            for view in data["footprint"]["reads"]
        ]
        signature = data["footprint"] | {
            "schema": StructType.fromJson(data["footprint"]["schema"]),
            "reads": input_views,
        }
        return cls(
            **data
            | {
                "step": Step.from_json(data["step"]),
                "footprint": StepSignature(**signature),
            }
        )


def load_saved_steps(spark: SparkSession, root: str) -> list[Step]:
    """Load the current steps saved under ``root``, or an empty list if no workflow has been opened there."""
    definition = CommitLog(Location(spark, f"{root}/definition")).latest() or {
        "stages": []
    }
    return [Step.from_json(stage["step"]) for stage in definition["stages"]]


def resolve_initial_steps(
    spark: SparkSession, root: str, steps: Sequence[Step | str]
) -> Sequence[Step | str] | None:
    """Return ``steps`` for a new workflow, or None so that an existing one resumes with its saved steps and edits."""
    return None if load_saved_steps(spark, root) else steps


class Workflow:
    """Runs each step as a separate named query that reads the previous step's committed output.

    The current step definitions, outputs and checkpoints are stored under ``root``. Reopening the
    same root resumes the workflow: ``steps=None`` preserves all earlier edits; otherwise any
    changed steps are swapped in. Besides its own parameters, a step's SQL may use ``:generation``,
    which increments on every edit, and ``:run_no``, which starts at 1 and increments on every reopen.

    ``upstream`` starts queries that feed or run alongside the source; they run before the first step.
    ``sources`` are additional streams that every step can read by name.
    If the source schema has changed since the workflow was last opened, all steps are replayed with the new schema.
    """

    def __init__(
        self,
        source: DataFrame,
        steps: Sequence[Step | str] | None,
        root: str,
        options: Options = Options(),
        upstream: Sequence[StartQuery] = (),
        sources: Mapping[str, DataFrame] | None = None,
    ):
        if source is None or not all(
            df.isStreaming for df in (source, *(sources or {}).values())
        ):
            raise ValueError("a workflow needs a streaming source")
        self.spark = source.sparkSession
        self.root = str(root)
        self.options = options
        self._source = source
        self._sources = dict(sources or {})
        self._upstream = upstream
        self._log = CommitLog(Location(self.spark, f"{root}/definition"))
        self._progress = (
            ProgressLog(self.spark, f"{root}/progress")
            if options.track_progress
            else None
        )
        self._lock = threading.RLock()
        self._interval: str | None = None
        self._feeders: list[StreamingQuery] = []
        self.queries: dict[int, StreamingQuery] = {}

        definition = self._log.latest() or {"run_no": 0, "stages": []}
        self.run_no = definition["run_no"] + 1
        self._buckets = definition.get("buckets", options.buckets)
        self._stages = [
            _Stage.from_json(stage, options.view_prefix)
            for stage in definition["stages"]
        ]
        if not self._stages:
            initial_steps = as_steps(steps)
            self._save(
                [
                    _Stage(*pair)
                    for pair in zip(initial_steps, self._try(1, initial_steps))
                ]
            )
        elif (
            definition.get("source", source.schema.simpleString())
            != source.schema.simpleString()
        ):
            self.replay_steps(1, steps or self.steps)
        else:
            self._save(self._stages)
            if steps is not None:
                self.update(steps)

    def __enter__(self) -> "Workflow":
        return self

    def __exit__(self, *_) -> None:
        self.stop()

    @property
    def steps(self) -> list[Step]:
        """The current step definitions."""
        return [stage.step for stage in self._stages]

    @property
    def generation(self) -> int:
        """The number of edits applied so far."""
        return max((stage.generation for stage in self._stages), default=0)

    def start(self, interval: str = DEFAULT_INTERVAL) -> "Workflow":
        """Start all steps with the given trigger ``interval``."""
        with self._lock:
            self._require_stopped()
            self._interval = interval
            try:
                self._start_upstream()
                self._start_from(1)
            except Exception:
                self.stop()
                raise
        return self

    def drain(self) -> None:
        """Block until every step has processed all currently available input; raise if a step has failed."""
        with self._lock:
            for query in self._all_queries():
                query.processAllAvailable()

    def stop(self) -> None:
        """Stop all steps. An interrupted batch is reprocessed on the next run."""
        with self._lock:
            self._stop_from(1)
            while self._feeders:
                self._feeders.pop().stop()
            if self._progress:
                self._progress.stop_listening()
            self._interval = None

    def run(self, through: int | None = None) -> "Workflow":
        """Process the available input one step at a time, optionally only up to step ``through``, then stop."""
        with self._lock:
            self._require_stopped()
            try:
                self._start_upstream()
                for query in self._feeders:
                    query.awaitTermination()
                for number in range(1, (through or len(self._stages)) + 1):
                    self._start_step(number).awaitTermination()
            finally:
                self.stop()
        return self

    def failures(self) -> list[Exception]:
        """Return the exceptions of all failed queries. Editing a failed step restarts it."""
        with self._lock:
            return [
                error for query in self._all_queries() if (error := query.exception())
            ]

    def swap(
        self, number: int, edit: Step | str | None = None, /, **params: ParamValue
    ) -> None:
        """Hot-swap a step's SQL, functions or parameter values, leaving its existing output unchanged.

        The edit is validated before any query stops. This step and all downstream steps then restart from their
        checkpoints and write to the same output, while upstream steps keep running. An aggregating step resumes
        from its saved state, so the edit must preserve its grouping keys, windows and aggregate types.
        """
        with self._lock:
            self._swap(number, self._stage(number).step.edited(edit, params))

    def steer(self, line: str) -> None:
        """Change the line that the first step filters on by setting its ``:line`` parameter."""
        if "line" not in self._stage(1).step.params:
            raise StepValidationError(1, "it has no parameter named line")
        self.swap(1, line=line)

    def update(self, steps: Sequence[Step | str]) -> None:
        """Compare a complete list of steps with the current definitions and swap in those that changed."""
        new_steps = as_steps(steps)
        with self._lock:
            if len(new_steps) != len(self._stages):
                raise StepValidationError(
                    len(new_steps),
                    f"this workflow has {len(self._stages)} steps; use a new root for others",
                )
            for number, step in enumerate(new_steps, 1):
                if step != self._stage(number).step:
                    self._swap(number, step)

    def replay(
        self, number: int, edit: Step | str | None = None, /, **params: ParamValue
    ) -> None:
        """Edit a step, then recompute it and all downstream steps from the start of their input.

        The steps get new output and checkpoint directories, and :meth:`output` reads the new output from then on.
        The old directories are left intact. Unlike a swap, a replay may change the step's output schema.
        """
        with self._lock:
            self.replay_steps(
                number,
                [self._stage(number).step.edited(edit, params), *self.steps[number:]],
            )

    def replay_steps(self, number: int, steps: Sequence[Step | str]) -> None:
        """Like :meth:`replay`, but redefine a step and all downstream steps at once."""
        new_steps = as_steps(steps)
        with self._lock:
            self._stage(number)
            if len(new_steps) != len(self._stages) - number + 1:
                raise StepValidationError(
                    number,
                    f"this workflow has {len(self._stages)} steps; use a new root for others",
                )
            generation = self.generation + 1
            signatures = self._try(number, new_steps)
            self._restart(
                number,
                [
                    _Stage(*pair, generation, generation)
                    for pair in zip(new_steps, signatures)
                ],
            )

    def output(self, number: int | None = None) -> DataFrame:
        """Return the committed output of a step (default: the last), excluding retracted rows."""
        df = self.stored(number)
        return changes.replay_changelog(df) if changes.CHANGE in df.columns else df

    def stored(self, number: int | None = None) -> DataFrame:
        """Return all rows a step has committed, with a signed ``_change`` and ``_batch`` if it can retract rows."""
        number = number or len(self._stages)
        return self.sink(number).read(self._stage(number).footprint.schema)

    def late_rows(self, number: int, view: str | None = None) -> DataFrame:
        """Return the late rows that a watermarked step dropped from ``view`` (default: its own input).

        ``_batch`` is the batch the row arrived in. ``_due_at`` is the end of its closed window, or its event time
        if the step has no windows. A row that missed several sliding windows appears once per window.
        """
        view = view or f"{self.options.view_prefix}{number}"
        if not self._stage(number).step.watermarks:
            raise ValueError(
                f"step {number} has no watermark, so no row is late for it"
            )
        return watermarked.late_rows(
            self.sink(number), view, self._schemas(number)[view]
        )

    def open_groups(self, number: int) -> DataFrame:
        """Read a step's open windows and their running aggregates from its state store."""
        return state.open_groups(self.spark, self.sink(number).checkpoint)

    def waiting_rows(self, number: int, side: str) -> DataFrame:
        """Read the rows buffered in a step's saved state for the ``left`` or ``right`` side of its join.

        For an interval join (``within``), ``side`` is the name of an input instead.
        """
        if self._stage(number).step.within:
            return joining.waiting_rows(self.sink(number), side)
        return state.waiting_rows(self.spark, self.sink(number).checkpoint, side)

    def sink(self, number: int) -> FileSink:
        """Return the sink that holds a step's output and checkpoint."""
        path = f"{self.root}/step-{number}/generation-{self._stage(number).output_generation}"
        is_last = number == len(self._stages)
        return FileSink(
            self.spark,
            path,
            self._format(is_last),
            dict(self.options.output_options) if is_last else {},
        )

    def progress(self) -> DataFrame:
        """Return input and output row counts, duration and latest ``captured_at`` (if present) per step and batch."""
        if not self._progress:
            raise ValueError(
                "progress is only recorded with Options(track_progress=True)"
            )
        with self._lock:
            for query in self.queries.values():
                self._progress.catch_up(query)
        return self._progress.read()

    def _start_upstream(self) -> None:
        if self._progress:
            self._progress.listen()
        for start_query in self._upstream:
            self._feeders.append(start_query(self._interval))

    def _require_stopped(self) -> None:
        if self._interval is not None:
            raise RuntimeError("the workflow is running already")

    def _all_queries(self) -> list[StreamingQuery]:
        return [*self._feeders, *self.queries.values()]

    def _stage(self, number: int) -> _Stage:
        if not 1 <= number <= len(self._stages):
            raise StepValidationError(
                number, f"the steps are numbered 1 to {len(self._stages)}"
            )
        return self._stages[number - 1]

    def _format(self, is_last: bool) -> str:
        return (
            self.options.output_format
            if is_last
            else "csv" if self.options.csv_handoff else "parquet"
        )

    def _binding(self, number: int, step: Step, generation: int = 0) -> StepBinding:
        return StepBinding(
            number,
            step,
            {"generation": generation, "run_no": self.run_no},
            self.options.view_prefix,
        )

    def _schemas(self, number: int) -> dict[str, StructType]:
        """Return the schemas of the views available to a step."""
        input_schemas = [self._source.schema]
        for previous_stage, stage in zip(self._stages, self._stages[1:number]):
            input_schemas.append(
                as_schema(stage.input_types)
                if stage.input_types
                else previous_stage.footprint.schema
            )
        extra_schemas = {view: df.schema for view, df in self._sources.items()}
        return {
            f"{self.options.view_prefix}{i}": schema
            for i, schema in enumerate(input_schemas, 1)
        } | extra_schemas

    def _input(self, number: int) -> DataFrame:
        if number == 1:
            return self._source
        previous_sink = self.sink(number - 1)
        input_types = self._stage(number).input_types
        read_options = file_stream_options(1 if self.options.single_file else None)
        if input_types is None:
            return previous_sink.stream(
                self._stage(number - 1).footprint.schema, **read_options
            )
        return cast_columns(
            previous_sink.stream(text_schema(input_types), **read_options), input_types
        )

    def _infer_input(self, number: int) -> None:
        """Infer a step's input schema from the existing CSV files, validate the step against it and save it."""
        if self._interval is not None:
            self.drain()
        previous_sink = self.sink(number - 1)
        raw_df = previous_sink.read(
            text_schema(self._stage(number - 1).footprint.schema.names)
        )
        input_types = self.options.csv_handoff.types_of(
            raw_df if raw_df.isEmpty() else previous_sink.read_by_header()
        )
        stage = self._stage(number)
        (signature,) = self._try(number, [stage.step], own_input=as_schema(input_types))
        updated_stage = replace(stage, input_types=input_types, footprint=signature)
        self._save([*self._stages[: number - 1], updated_stage, *self._stages[number:]])

    def _try(
        self,
        first_number: int,
        steps: Sequence[Step],
        own_input: StructType | None = None,
    ) -> list[StepSignature]:
        last_number = len(self._stages) or len(steps)
        bindings = [
            self._binding(number, step)
            for number, step in enumerate(steps, first_number)
        ]
        schemas = self._schemas(first_number) | (
            {bindings[0].view: own_input} if own_input else {}
        )
        return try_steps(
            self.spark,
            schemas,
            bindings,
            [self._format(binding.number == last_number) for binding in bindings],
        )

    def _swap(self, number: int, step: Step) -> None:
        stage = self._stage(number)
        old_signature, (new_signature,) = stage.footprint, self._try(number, [step])
        saved_state = old_signature.state and (
            state.describe_state_schema(self.spark, self.sink(number).checkpoint)
            or old_signature.state
        )
        if incompatibility := find_swap_incompatibility(
            old_signature,
            new_signature,
            saved_state,
            same_sql=step.sql == stage.step.sql,
        ):
            raise StepValidationError(number, f"{incompatibility}; use a replay")
        stages_to_restart = [
            replace(stage, step=step, footprint=new_signature),
            *self._stages[number:],
        ]
        self._restart(
            number,
            [
                replace(affected_stage, generation=self.generation + 1)
                for affected_stage in stages_to_restart
            ],
        )

    def _restart(self, number: int, stages: list[_Stage]) -> None:
        """Deploy new stages from step ``number`` onward, rolling back if they fail to start."""
        previous_stages = self._stages
        self._stop_from(number)
        try:
            self._save([*previous_stages[: number - 1], *stages])
            self._start_from(number)
        except Exception:
            self._stop_from(number)
            self._save(previous_stages)
            self._start_from(number)
            raise

    def _save(self, stages: list[_Stage]) -> None:
        definition = {
            "run_no": self.run_no,
            "source": self._source.schema.simpleString(),
            "buckets": self._buckets,
        }
        self._log.commit(definition | {"stages": [stage.to_json() for stage in stages]})
        self._stages = stages

    def _start_from(self, first_number: int) -> None:
        if self._interval is not None:
            for number in range(first_number, len(self._stages) + 1):
                self._start_step(number)

    def _start_step(self, number: int) -> StreamingQuery:
        if (
            self.options.csv_handoff
            and number > 1
            and self._stage(number).input_types is None
        ):
            self._infer_input(number)
        stage, options = self._stage(number), self.options
        query_name = f"{options.name}_g{stage.generation}_step{number}"
        binding = self._binding(number, stage.step, stage.generation)
        views = {
            f"{options.view_prefix}{i}": self._input(i) for i in range(1, number + 1)
        } | self._sources
        if self._progress:
            self._progress.expect(query_name, number, stage.generation)
            views[binding.view] = counted(views[binding.view], ROWS_IN)
        deployment = Deployment(
            self.sink(number),
            query_name,
            self._interval,
            options.single_file,
            self._buckets,
            self._progress,
        )
        self.queries[number] = resolve_step_kind(binding, self._schemas(number))(
            binding, deployment
        ).start(views, stage.footprint)
        return self.queries[number]

    def _stop_from(self, first_number: int) -> None:
        for number in sorted(
            (number for number in self.queries if number >= first_number), reverse=True
        ):
            query = self.queries.pop(number)
            query.stop()
            if self._progress:
                self._progress.catch_up(query)
