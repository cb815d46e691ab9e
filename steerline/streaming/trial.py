"""Dry runs on empty streams that validate steps and edits before any live query or data is affected."""

from collections.abc import Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import replace

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from steerline.plans.steps import StepBinding, StepValidationError
from steerline.storage.folders import Location, create_scratch_folder, scratch_scope
from steerline.streaming.job import FileSink
from steerline.streaming.kinds import resolve_step_kind
from steerline.streaming.kinds.base import Deployment, StepSignature
from steerline.streaming.kinds.revising import ROW_BY_ROW


@contextmanager
def _refuse_step_on_error(number: int) -> Iterator[None]:
    try:
        yield
    except PySparkException as error:
        raise StepValidationError(number, error) from error


def _strip_streaming_metadata(schema: StructType) -> StructType:
    """Drop column metadata, since Spark's watermark and window markers are only valid within one query."""
    stripped_schema = StructType()
    for field in schema:
        stripped_schema.add(field.name, field.dataType)
    return stripped_schema


@scratch_scope()
def try_steps(
    spark: SparkSession,
    schemas: Mapping[str, StructType],
    bindings: Sequence[StepBinding],
    formats: Sequence[str],
) -> list[StepSignature]:
    """Dry-run consecutive steps concurrently; raise :class:`StepValidationError` if any fails.

    ``schemas`` describes the views available to the first step, and ``formats`` lists each step's output format.
    """
    scratch_dir = Location(spark, create_scratch_folder(spark, "trial"))

    def create_empty_stream(view: str, schema: StructType) -> DataFrame:
        (scratch_dir / f"views/{view}/rows.json").publish_text("\n")
        return spark.readStream.schema(schema).json(f"{scratch_dir.path}/views/{view}")

    views, dry_runs = {
        view: create_empty_stream(view, schema) for view, schema in schemas.items()
    }, []
    with ThreadPoolExecutor() as pool:
        for binding, file_format in zip(bindings, formats):
            sink = FileSink(
                spark, f"{scratch_dir.path}/step-{binding.number}", file_format
            )
            step = resolve_step_kind(
                binding, {view: df.schema for view, df in views.items()}
            )(binding, Deployment(sink))
            with _refuse_step_on_error(binding.number):
                schema = _strip_streaming_metadata(step.output_schema(views))
                next_view = f"{binding.view_prefix}{binding.number + 1}"
                dry_runs.append(
                    (
                        schema,
                        pool.submit(
                            _refuse_step_on_error(binding.number)(step.rehearse), views
                        ),
                    )
                )
                views = views | {next_view: create_empty_stream(next_view, schema)}
    return [replace(future.result(), schema=schema) for schema, future in dry_runs]


def find_swap_incompatibility(
    old: StepSignature, new: StepSignature, saved_state: str | None, same_sql: bool
) -> str | None:
    """Return why an edited step cannot resume from the old checkpoint, state and output, or None if it can."""
    if new.schema.simpleString() != old.schema.simpleString():
        return f"its output columns would change from {old.schema.simpleString()} to {new.schema.simpleString()}"
    if list(new.reads) != list(old.reads):
        return "it would read other inputs than its saved progress covers"
    if new.method != old.method:
        return f"its saved progress is that of {old.method}, not of {new.method}"
    if new.method == ROW_BY_ROW:
        return (
            "without a key it could no longer withdraw the rows that it has passed on"
        )
    if new.state != saved_state:
        return f"its saved state, {saved_state or 'none'}, does not fit the state it needs, {new.state or 'none'}"
    if new.windows != old.windows:
        return f"its saved state has the windows {old.windows}, not {new.windows}"
    if (old.keeps_state or new.keeps_state) and not (new.state or same_sql):
        return "only the state of aggregations carries over to other SQL"
    return None
