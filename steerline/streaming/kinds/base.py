"""Base class and shared helpers for step kinds."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from steerline.functions.columns import quoted
from steerline.plans.steps import StepBinding, StepValidationError
from steerline.storage.folders import create_scratch_folder, scratch_scope
from steerline.storage.sink_log import prepare_output
from steerline.streaming import state
from steerline.streaming.job import FileSink, with_trigger
from steerline.streaming.progress import ProgressLog

Views = Mapping[str, DataFrame]


@dataclass(frozen=True)
class StepSignature:
    """The properties that determine a step's compatibility with existing output, checkpoints and state."""

    schema: StructType
    reads: Sequence[str]
    keeps_state: bool
    method: str = "appending"
    state: str | None = None
    """The state store schema, set only if other SQL with the same state schema can resume from that state."""
    windows: str = ""
    correlated: bool = False
    """Whether the SQL runs as a correlated subquery per snapshot."""


@dataclass(frozen=True)
class Deployment:
    """Runtime configuration for a step, including its sink and trigger interval."""

    sink: FileSink
    name: str | None = None
    interval: str | None = None
    single_file: bool = False
    buckets: int = 1
    progress: ProgressLog | None = None


def pack_tagged_union(views: Views, *shared_cols: str) -> DataFrame:
    """Union the views into ``shared_cols`` plus one struct column per view, null in rows from other views."""

    def pack_view(name: str) -> DataFrame:
        payload_cols = (
            quoted(column)
            for column in views[name].columns
            if column not in shared_cols
        )
        return views[name].select(*shared_cols, F.struct(*payload_cols).alias(name))

    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        map(pack_view, views),
    )


def unpack_tagged_union(df: DataFrame, name: str, *shared_cols: str) -> DataFrame:
    """Extract one view from the output of :func:`pack_tagged_union`."""
    return df.filter(F.col(name).isNotNull()).select(f"{name}.*", *shared_cols)


class StepKind(ABC):
    """A strategy for executing a step's SQL over streams and storing the result."""

    def __init__(self, binding: StepBinding, deployment: Deployment):
        self.bind = binding
        self.step = binding.step
        self.deployment = deployment
        self.sink = deployment.sink
        self.spark = deployment.sink.spark

    @abstractmethod
    def output_schema(self, views: Views) -> StructType:
        """Return the schema of the stored output."""

    @abstractmethod
    def rehearse(self, views: Views) -> StepSignature:
        """Dry-run the step on empty streams, each in a directory named after its view; raise if it cannot run."""

    @abstractmethod
    def start(self, views: Views, signature: StepSignature) -> StreamingQuery:
        """Start the streaming query, resuming from the checkpoint."""

    def _refusal(self, reason: str) -> StepValidationError:
        return StepValidationError(self.bind.number, reason)

    def _read(self, views: Views) -> dict[str, DataFrame]:
        """Return the views referenced by the SQL."""
        referenced_names = self.step.names()
        if not (
            input_views := {
                view: df
                for view, df in views.items()
                if view.lower() in referenced_names
            }
        ):
            raise self._refusal(f"it reads none of its inputs, {', '.join(views)}")
        return input_views

    def _footprint(
        self, query: StreamingQuery, schema: StructType, method: str
    ) -> StepSignature:
        """Derive the step's signature from a dry-run query on empty streams."""
        query.awaitTermination()
        progress = query.lastProgress
        source_names = [
            source.description.rstrip("]").rpartition("/")[2]
            for source in progress.sources
        ]
        operators = {operator.operatorName for operator in progress.stateOperators}
        state_schema = (
            state.describe_state_schema(self.spark, self.sink.checkpoint)
            if operators and operators <= state.PORTABLE_OPERATORS
            else None
        )
        return StepSignature(
            schema, source_names, bool(operators), method, state_schema
        )

    def _check_format(self, schema: StructType) -> None:
        """Write an empty DataFrame so that Spark rejects columns the output format does not support."""
        null_cols = (
            F.lit(None).cast(field.dataType).alias(field.name) for field in schema
        )
        self.spark.range(0).select(*null_cols).write.save(
            f"{self.sink.root}/format", self.sink.file_format
        )

    def _each_batch(
        self,
        stream_df: DataFrame,
        process_batch: Callable[[DataFrame, int], None],
        output_mode: str = "append",
    ) -> StreamingQuery:
        prepare_output(self.spark, self.sink.path)
        writer = stream_df.writeStream.queryName(
            self.deployment.name or self.sink.path
        ).outputMode(output_mode)
        writer = writer.foreachBatch(scratch_scope()(process_batch)).option(
            "checkpointLocation", self.sink.checkpoint
        )
        return with_trigger(writer, self.deployment.interval).start()

    def _land(self, batch_df: DataFrame) -> DataFrame:
        """Materialize a micro-batch so it is computed once, then read it as a regular table in the caller's session."""
        path = f"{create_scratch_folder(self.spark, 'batch')}/rows"
        batch_df.write.parquet(path)
        return self.spark.read.schema(batch_df.schema).parquet(path)

    def _emit(self, df: DataFrame, batch_id: int) -> None:
        if self.deployment.progress:
            df = self._land(df)
            self.deployment.progress.note_output(
                self.deployment.name, batch_id, df.count()
            )
        self.sink.append(df, batch_id, self.deployment.single_file)
