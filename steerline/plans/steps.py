"""A step is one SQL query; a chain is a list of steps, each reading the output of the previous one.

Step ``k`` reads its input from the view ``input<k>``, and can also read the inputs of earlier steps
by their numbers. Values are bound as named parameters, never interpolated into the SQL.
"""

import re
import threading
from collections.abc import Mapping, Sequence
from contextlib import ExitStack
from dataclasses import asdict, dataclass, field, replace

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame

from steerline.functions.clock import epoch_ms_to_timestamp
from steerline.plans.user_functions import FunctionValidationError, registered
from steerline.schema import DEFAULT_LINE, MAP_FIELDS

VIEW_PREFIX = "input"

ParamValue = str | int | float | bool | None

# Temporary views and functions are session-scoped, so only one step is bound at a time.
_BINDING_LOCK = threading.Lock()

_DECLARATION = re.compile(r"^[ \t]*--[ \t]*@(\w+)(.*)$", re.MULTILINE)
_STRING_OR_COMMENT = re.compile(
    r"""('(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*")|--[^\n]*|/\*.*?\*/""", re.DOTALL
)


class StepValidationError(ValueError):
    """Raised when a step or an edit cannot be run. The message gives the step number and the reason."""

    def __init__(self, number: int, reason: str | Exception):
        super().__init__(f"step {number} refused: {_first_line(reason)}")
        self.number = number


def _first_line(reason: str | Exception) -> str:
    return str(reason).strip().partition("\n")[0]


@dataclass(frozen=True)
class Watermark:
    """The allowed lateness on an event-time ``column`` of ``view``, which defaults to the step's own input."""

    column: str
    delay: str
    view: str | None = None


@dataclass(frozen=True)
class Snapshots:
    """The columns that hold a snapshot's identifier (``key``) and its expected row count (``size``).

    Without ``size``, each batch must contain only complete snapshots. This holds if a snapshot is one delivered file
    or comes from another snapshot step, and all intermediate steps work row by row.
    """

    key: str
    size: str | None = None


@dataclass(frozen=True)
class Step:
    """A SQL query, the values of its ``:name`` parameters, and its declarations.

    By default a step is append-only and never drops late rows. It may declare one of the following:

    - ``watermarks``, to close time windows and evict buffered rows from join state;
    - ``snapshots``, to run arbitrary batch SQL over each complete snapshot separately;
    - a ``key``, to keep the result up to date for each value of these columns, retracting rows that new input
      invalidates. An empty key covers the whole result. With ``sets``, input rows are deduplicated.

    ``functions`` maps SQL function names to user-defined functions, each given as ``module:attribute``.

    An inner join of two watermarked inputs may declare that matching rows have event times ``within`` an interval,
    such as ``2 minutes`` or ``:bound seconds``. It then stores only pending rows, which is faster on a backlog.
    """

    sql: str
    params: Mapping[str, ParamValue] = field(default_factory=dict)
    watermarks: Sequence[Watermark] = ()
    snapshots: Snapshots | None = None
    key: Sequence[str] | None = None
    sets: bool = False
    functions: Mapping[str, str] = field(default_factory=dict)
    within: str | None = None

    def __post_init__(self):
        """Normalize sequences to tuples, so that a deserialized step is not mistaken for an edit."""
        key = [self.key] if isinstance(self.key, str) else self.key
        object.__setattr__(self, "key", None if key is None else tuple(key))
        object.__setattr__(self, "watermarks", tuple(self.watermarks))

    @classmethod
    def from_text(
        cls, sql: str, params: Mapping[str, ParamValue] | None = None
    ) -> "Step":
        """Parse a step whose declarations are SQL comments, each on its own line. Other comments are ignored.

        Supports ``-- @watermark [view.]column delay``, ``-- @snapshots key [size]``, ``-- @key [column ...]``,
        ``-- @within interval``, ``-- @sets`` and ``-- @function name module:attribute``.
        """
        step = cls(sql, params or {})
        for kind, args in _DECLARATION.findall(sql or ""):
            match [kind, *args.replace(",", " ").split()]:
                case ["watermark", qualified_column, *delay]:
                    view, _, column = qualified_column.rpartition(".")
                    watermark = Watermark(column, " ".join(delay), view or None)
                    step = replace(step, watermarks=[*step.watermarks, watermark])
                case ["within", *interval]:
                    step = replace(step, within=" ".join(interval))
                case ["snapshots", key, *size]:
                    step = replace(step, snapshots=Snapshots(key, *size[:1]))
                case ["key", *columns]:
                    step = replace(step, key=columns)
                case ["sets"]:
                    step = replace(step, sets=True)
                case ["function", name, reference]:
                    step = replace(step, functions={**step.functions, name: reference})
        return step

    def to_json(self) -> dict:
        """Serialize the step to a JSON-compatible dict."""
        return asdict(
            replace(self, params=dict(self.params), functions=dict(self.functions))
        )

    @classmethod
    def from_json(cls, data: dict) -> "Step":
        """Deserialize a step from the output of :meth:`to_json`."""
        snapshots = data.get("snapshots") and Snapshots(**data["snapshots"])
        watermarks = [
            Watermark(**watermark) for watermark in data.get("watermarks", ())
        ]
        return cls(**data | {"snapshots": snapshots, "watermarks": watermarks})

    def edited(
        self, edit: "Step | str | None", params: Mapping[str, ParamValue]
    ) -> "Step":
        """Return an edited copy with merged parameters. SQL text without declarations keeps the existing ones."""
        step = (
            edit
            if isinstance(edit, Step)
            else self if edit is None else Step.from_text(edit)
        )
        if isinstance(edit, str) and step == Step(edit):
            step = replace(self, sql=edit)
        return replace(step, params={**self.params, **step.params, **params})

    def uncommented(self) -> str:
        """Return the SQL with comments removed."""
        return _STRING_OR_COMMENT.sub(lambda match: match[1] or " ", self.sql)

    def names(self) -> set[str]:
        """Return all identifiers and keywords in the SQL, lowercased."""
        tokens = re.findall(
            r"`((?:[^`]|``)+)`|\b([^\W\d]\w*)", _STRING_OR_COMMENT.sub(" ", self.sql)
        )
        return {
            (quoted.replace("``", "`") or unquoted).lower()
            for quoted, unquoted in tokens
        }


def as_steps(steps: Sequence[Step | str]) -> list[Step]:
    """Parse strings with :meth:`Step.from_text`, and validate that the chain is non-empty and every step has SQL."""
    if not steps:
        raise ValueError("a chain needs at least one step")
    chain = [step if isinstance(step, Step) else Step.from_text(step) for step in steps]
    for number, step in enumerate(chain, 1):
        if not (step.sql or "").strip():
            raise StepValidationError(number, "it has no SQL")
    return chain


def keep_line(line: str = DEFAULT_LINE) -> Step:
    """Build the typical first step, which filters records to a single line."""
    return Step(f"SELECT * FROM {VIEW_PREFIX}1 WHERE linha = :line", {"line": line})


def projection_step(*columns: str) -> Step:
    """Build the typical second step, which selects the given columns or expressions followed by ``MAP_FIELDS``."""
    return Step(f"SELECT {', '.join((*columns, *MAP_FIELDS))} FROM {VIEW_PREFIX}2")


def with_fix_time(records: DataFrame) -> DataFrame:
    """Convert ``datahora`` from epoch milliseconds to a timestamp, as the first step expects."""
    return records.withColumn("datahora", epoch_ms_to_timestamp("datahora"))


@dataclass(frozen=True)
class StepBinding:
    """A step bound to its position in a chain, with ``values`` that override its parameters."""

    number: int
    step: Step
    values: Mapping[str, ParamValue] = field(default_factory=dict)
    view_prefix: str = VIEW_PREFIX

    @property
    def view(self) -> str:
        """The name of the step's input view."""
        return f"{self.view_prefix}{self.number}"

    def __call__(
        self, views: Mapping[str, DataFrame], sql: str | None = None
    ) -> DataFrame:
        """Run the step's SQL, or ``sql`` if given, over ``views`` with the step's parameters and functions.

        Only queries are accepted: ``spark.sql`` would eagerly execute a command such as ``DROP TABLE``, so the SQL is
        first validated with ``DESCRIBE QUERY``, which fails to parse commands.
        """
        views = dict(views)
        sql = sql or self.step.sql
        params = {**self.step.params, **self.values}
        spark = next(iter(views.values())).sparkSession
        with _BINDING_LOCK, ExitStack() as stack:
            try:
                for watermark in self.step.watermarks:
                    if (view := watermark.view or self.view) not in views:
                        raise StepValidationError(
                            self.number, f"it has no input {view} to put a watermark on"
                        )
                    views[view] = views[view].withWatermark(
                        watermark.column, watermark.delay
                    )
                for view, df in views.items():
                    df.createTempView(view)
                    stack.callback(df.sparkSession.catalog.dropTempView, view)
                for name, reference in self.step.functions.items():
                    stack.enter_context(registered(spark, name, reference))
                spark.sql(f"DESCRIBE QUERY {sql}", args=params)
                return spark.sql(sql, args=params)
            except (PySparkException, FunctionValidationError) as error:
                raise StepValidationError(self.number, error) from error


def apply_step(
    inputs: Sequence[DataFrame],
    step: Step,
    params: Mapping[str, ParamValue] | None = None,
    view_prefix: str = VIEW_PREFIX,
) -> DataFrame:
    """Apply a step to batch or streaming ``inputs``: those of all earlier steps, followed by its own."""
    if step.snapshots or step.sets:
        raise StepValidationError(
            len(inputs), "a step over snapshots or sets runs only in a workflow"
        )
    views = {f"{view_prefix}{number}": df for number, df in enumerate(inputs, 1)}
    return StepBinding(len(inputs), step, params or {}, view_prefix)(views)


def run_chain(
    source: DataFrame,
    steps: Sequence[Step | str],
    params: Mapping[str, ParamValue] | None = None,
    view_prefix: str = VIEW_PREFIX,
) -> DataFrame:
    """Compose the chain into one query. No step is materialized, so filters and pruning are pushed down to the scan."""
    inputs = [source]
    for step in as_steps(steps):
        inputs.append(apply_step(inputs, step, params, view_prefix))
    return inputs[-1]
