"""Execution strategies for workflow steps, selected from each step's declarations and inputs."""

from collections.abc import Mapping

from pyspark.sql.types import StructType

from steerline.plans.steps import StepBinding, StepValidationError
from steerline.streaming.changes import CHANGE
from steerline.streaming.kinds.appending import AppendingStep
from steerline.streaming.kinds.base import StepKind
from steerline.streaming.kinds.joining import BoundedJoinStep
from steerline.streaming.kinds.revising import KeyedStep, RowwiseStep
from steerline.streaming.kinds.snapshots import SnapshotStep
from steerline.streaming.kinds.watermarked import WatermarkedStep


def resolve_step_kind(
    binding: StepBinding, schemas: Mapping[str, StructType]
) -> type[StepKind]:
    """Select the execution strategy for a step, given the schemas of the available views."""
    step = binding.step
    referenced_names = binding.step.names()
    if bool(step.watermarks) + bool(step.snapshots) + (step.key is not None) > 1:
        raise StepValidationError(
            binding.number, "it may declare only one of watermarks, snapshots and a key"
        )
    if step.within and not step.watermarks:
        raise StepValidationError(
            binding.number,
            "a join within a span needs a watermark on each of its inputs",
        )
    if step.key is not None:
        return KeyedStep
    if step.sets:
        raise StepValidationError(
            binding.number, "only a step with a key can take its inputs as sets"
        )
    if any(
        CHANGE in schema.names
        for view, schema in schemas.items()
        if view.lower() in referenced_names
    ):
        if step.watermarks or step.snapshots:
            raise StepValidationError(
                binding.number,
                "rows of its input can be withdrawn, so no window or snapshot is final",
            )
        return RowwiseStep
    if step.within:
        return BoundedJoinStep
    return (
        SnapshotStep
        if step.snapshots
        else WatermarkedStep if step.watermarks else AppendingStep
    )
