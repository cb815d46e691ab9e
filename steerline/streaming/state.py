"""Helpers for reading a streaming query's state from Spark's state store."""

import json
from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from steerline.storage.folders import Location

# Operators whose state is fully described by its schema. Joins are excluded because their state keys are unnamed.
PORTABLE_OPERATORS = frozenset(
    {
        "stateStoreSave",
        "sessionWindowStateStoreSaveExec",
        "dedupe",
        "dedupeWithinWatermark",
    }
)


def _has_state(spark: SparkSession, checkpoint: str) -> bool:
    checkpoint_dir = Location(spark, checkpoint)
    return (checkpoint_dir / "state").exists() and bool(
        checkpoint_dir.glob("commits/[0-9]*")
    )


def _read_state_store(
    spark: SparkSession, checkpoint: str, **options: str
) -> DataFrame:
    if not _has_state(spark, checkpoint):
        raise FileNotFoundError(f"no state has been saved in {checkpoint}")
    return spark.read.format("statestore").options(**options).load(checkpoint)


def describe_state_schema(spark: SparkSession, checkpoint: str) -> str | None:
    """Describe each operator's key and value schemas, or return None if no state has been committed."""
    if not _has_state(spark, checkpoint):
        return None
    operator_ids = sorted(
        name
        for name in Location(spark, f"{checkpoint}/state").names()
        if name.isdecimal()
    )
    schemas = (
        _read_state_store(spark, checkpoint, operatorId=operator_id).schema
        for operator_id in operator_ids
    )
    return "; ".join(
        " by ".join(schema[field].dataType.simpleString() for field in ("value", "key"))
        for schema in schemas
    )


def get_grouping_columns(spark: SparkSession, checkpoint: str) -> list[str]:
    """Return the grouping columns of the first aggregation."""
    return _read_state_store(spark, checkpoint).schema["key"].dataType.names


def open_groups(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Return the first aggregation's state: its grouping keys followed by its aggregation buffer fields.

    Fields keep Spark's names, with a suffix on duplicates: ``count(*), avg(x)`` yields ``count, sum, count_2``.
    """
    state_df = _read_state_store(spark, checkpoint)
    name_counts = Counter()
    buffer_schema = StructType()
    for field in state_df.schema["value"].dataType:
        name_counts[field.name] += 1
        buffer_schema.add(
            (
                field.name
                if name_counts[field.name] == 1
                else f"{field.name}_{name_counts[field.name]}"
            ),
            field.dataType,
        )
    return state_df.select("key", F.col("value").cast(buffer_schema)).select(
        "key.*", "value.*"
    )


def waiting_rows(spark: SparkSession, checkpoint: str, side: str) -> DataFrame:
    """Return the buffered rows on the ``left`` or ``right`` side of a join that can still be matched."""
    return _read_state_store(spark, checkpoint, joinSide=side).select("value.*")


def get_late_event_watermark_ms(
    spark: SparkSession, checkpoint: str, batch_id: int
) -> int:
    """Return a batch's cutoff for late events, which is the watermark the previous batch ran with."""
    if batch_id == 0:
        return 0
    offset_metadata = (
        Location(spark, f"{checkpoint}/offsets/{batch_id - 1}")
        .read_text()
        .splitlines()[1]
    )
    return json.loads(offset_metadata)["batchWatermarkMs"]
