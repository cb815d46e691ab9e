"""Changelogs: tables in which each row has a signed count, positive for inserts and negative for retractions."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from steerline.functions.columns import quoted
from steerline.storage.tables import VersionedTable

CHANGE, BATCH, KEY = "_change", "_batch", "_key"

_BUCKET_COLUMN = "bucket_"
_COPIES_PER_CHUNK = 4096


def changelog_schema(schema: StructType) -> StructType:
    """Return the changelog schema for a table schema."""
    return StructType(list(schema)).add(CHANGE, "long").add(BATCH, "long")


def as_changelog(rows: DataFrame, sign: int = 1) -> DataFrame:
    """Convert plain rows to inserts, or drop the batch IDs from a changelog. A ``sign`` of -1 negates the changes."""
    copies = F.col(CHANGE) if CHANGE in rows.columns else F.lit(1)
    return rows.drop(BATCH).withColumn(CHANGE, (copies * sign).cast("bigint"))


def consolidate_changes(changes: DataFrame) -> DataFrame:
    """Sum the changes for each distinct row, dropping rows that net to zero."""
    columns = (quoted(name) for name in changes.columns if name != CHANGE)
    return (
        changes.groupBy(*columns)
        .agg(F.sum(CHANGE).alias(CHANGE))
        .filter(F.col(CHANGE) != 0)
    )


def expand_inserts(changes: DataFrame) -> DataFrame:
    """Return the inserted rows, each repeated according to its change count."""
    start, count = F.col("_first"), F.col(CHANGE)
    chunks = changes.filter(count > 0).withColumn(
        "_first", F.explode(F.sequence(F.lit(1), count, F.lit(_COPIES_PER_CHUNK)))
    )
    copies = F.explode(F.sequence(start, F.least(start + _COPIES_PER_CHUNK - 1, count)))
    return chunks.withColumn("_first", copies).drop("_first", CHANGE)


def replay_changelog(changes: DataFrame) -> DataFrame:
    """Reconstruct a table from its changelog."""
    return expand_inserts(consolidate_changes(as_changelog(changes)))


class ChangelogTable:
    """Stores rows with their change counts, bucketed by the ``_key`` column.

    Each batch writes only its own changes. A bucket with many appends is compacted to its net changes, so its size
    tracks the live rows rather than their history.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int):
        self._table = VersionedTable(spark, path, [_BUCKET_COLUMN])
        self._bucket = F.pmod(F.xxhash64(KEY), F.lit(buckets)).alias(_BUCKET_COLUMN)

    def buckets_of(self, rows: DataFrame) -> list[int]:
        """Return the buckets that the keys in ``rows`` hash to."""
        return self._table.partitions_of(rows.select(self._bucket))

    def add(self, changes: DataFrame, batch_id: int) -> DataFrame:
        """Idempotently append a batch's net changes and return them as stored."""

        def compact(stored: DataFrame) -> DataFrame:
            merged = stored.withColumn(
                BATCH, F.when(F.col(BATCH) == batch_id, F.col(BATCH))
            )
            return consolidate_changes(merged).select(*map(quoted, stored.columns))

        delta = consolidate_changes(changes).select(
            "*", F.lit(batch_id).cast("bigint").alias(BATCH), self._bucket
        )
        buckets = self._table.append(delta, batch_id, compact)
        return (
            self._table.read(buckets)
            .filter(F.col(BATCH) == batch_id)
            .drop(_BUCKET_COLUMN)
        )

    def with_keys_of(
        self, changes: DataFrame, buckets: Iterable[int]
    ) -> DataFrame | None:
        """Return all stored changes in ``buckets`` for the keys in ``changes``, or None before the first batch."""
        if not self._table.exists():
            return None
        return (
            self._table.read(buckets)
            .drop(BATCH, _BUCKET_COLUMN)
            .join(changes.select(KEY).distinct(), KEY, "left_semi")
        )
