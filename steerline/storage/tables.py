"""Two file-based table formats with atomic, idempotent writes.

Spark's file sink can only append, and ``mode("overwrite")`` deletes the old rows before the new
ones are committed. Both formats here write new files and then publish them with a single rename.
"""

import time
from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from steerline.storage import csv_format
from steerline.storage.folders import CommitLog, Location, OwnedFolder
from steerline.storage.sink_log import commit_batch, prepare_output

_WHOLE_TABLE = ""
_MAX_WRITES_PER_PARTITION = 32

# Skip the rebalance when replacing up to this many partitions: one file per task and partition is acceptable.
_FEW_PARTITIONS = 6

# Retention period for replaced files, so that in-flight queries can finish reading them.
_GRACE_S = 3600

# Per table, the folders written by this process and when each was first seen to be unreferenced.
_OWN_WRITES: dict[str, dict[OwnedFolder, float]] = {}


def _empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    return spark.range(0).select(
        *(F.lit(None).cast(field.dataType).alias(field.name) for field in schema)
    )


def _rebalance(rows: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rebalance by the partition columns to avoid small files and split skewed partitions across tasks."""
    return rows.hint("rebalance", *partition_by) if partition_by else rows


class VersionedTable:
    """A Parquet table whose partitions are overwritten or appended to in atomic commits.

    The first column of ``partition_by`` is the unit of replacement. Its values must be non-null
    numbers, dates or simple strings. Disable ``rebalance`` to save a shuffle when each task has rows
    for only a few partitions. A commit may record its micro-batch ID, in which case committing
    that batch again is a no-op.

    Files are immutable. Those written by this process are deleted an hour after being replaced;
    files left by earlier runs must be cleaned up by the table's owner, see :meth:`unreferenced`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Sequence[str] = (),
        rebalance: bool = True,
    ):
        self.spark = spark
        self.partition_by = tuple(partition_by)
        self.rebalance = rebalance
        self._data = Location(spark, f"{path}/data")
        self._log = CommitLog(Location(spark, f"{path}/commits"))
        self._own_writes = _OWN_WRITES.setdefault(self._data.uri(), {})

    def exists(self) -> bool:
        """Return whether the table has any commit, even an empty one."""
        return self._log.latest() is not None

    def has_batch(self, batch_id: int | None) -> bool:
        """Return whether this micro-batch has already been committed."""
        return batch_id is not None and batch_id <= self.last_batch()

    def partitions(self) -> list[str]:
        """Return the values of the first partition column that have rows."""
        return sorted(self._head()["writes"])

    def partitions_of(self, rows: DataFrame) -> list:
        """Return the distinct values of the first partition column in ``rows``."""
        return [
            row[0] for row in rows.select(self.partition_by[0]).distinct().collect()
        ]

    def folders(self, partitions: Iterable | None = None) -> list[str]:
        """Return the data folders of the current table version."""
        writes = self._head()["writes"]
        selected = (
            writes.keys()
            if partitions is None
            else writes.keys() & set(map(str, partitions))
        )
        prefix = f"/{self.partition_by[0]}=" if self.partition_by else ""
        return [
            f"{self._data.path}/write_id={write}{prefix}{key}"
            for key in sorted(selected)
            for write in writes[key]
        ]

    def unreferenced(self) -> list[str]:
        """Return the write folders no longer referenced. The owner may delete them once they have no readers."""
        referenced = {
            f"write_id={write}"
            for writes in self._head()["writes"].values()
            for write in writes
        }
        names = self._data.names() if self._data.exists() else []
        return [f"{self._data.path}/{name}" for name in sorted(set(names) - referenced)]

    def free_replaced(self, grace_s: float) -> None:
        """Delete folders written by this process that have been unreferenced for at least ``grace_s`` seconds."""
        referenced = {
            write for writes in self._head()["writes"].values() for write in writes
        }
        now = time.monotonic()
        for folder, replaced_at in list(self._own_writes.items()):
            if folder.id not in referenced:
                self._own_writes[folder] = min(replaced_at, now)
            if self._own_writes[folder] + grace_s <= now:
                folder.discard()
                del self._own_writes[folder]

    def last_batch(self) -> int:
        """Return the ID of the last committed micro-batch, or -1 if there is none."""
        return self._head()["last_batch"]

    def read(self, partitions: Iterable | None = None) -> DataFrame:
        """Read the committed rows, optionally pruning to the given partitions before any files are listed."""
        if not self.exists():
            raise FileNotFoundError(f"nothing has been committed to {self._data.path}")
        schema = StructType.fromJson(self._head()["schema"])
        folders = self.folders(partitions)
        if not folders:
            return _empty_dataframe(self.spark, schema)
        reader = self.spark.read.schema(
            StructType(list(schema)).add("write_id", "string")
        )
        return (
            reader.option("basePath", self._data.path)
            .parquet(*folders)
            .select(*schema.names)
        )

    def read_like(
        self, rows: DataFrame, partitions: Iterable | None = None
    ) -> DataFrame:
        """As :meth:`read`, but a table that does not exist yet is empty, with the columns of ``rows``."""
        return (
            self.read(partitions)
            if self.exists()
            else _empty_dataframe(self.spark, rows.schema)
        )

    def append(
        self,
        rows: DataFrame,
        batch_id: int | None = None,
        combine: Callable[[DataFrame], DataFrame] | None = None,
    ) -> list[str]:
        """Append rows and return the partitions written, even when the latest batch is replayed.

        A partition fragmented by many appends is compacted, applying ``combine`` if given.
        """
        self.replace(rows, partitions=(), batch_id=batch_id)
        head = self._head()
        fragmented = [
            key
            for key in head["written"]
            if len(head["writes"][key]) > _MAX_WRITES_PER_PARTITION
        ]
        if fragmented:
            stored = self.read(fragmented)
            self._commit(
                combine(stored) if combine else stored,
                fragmented,
                written=head["written"],
            )
        return head["written"]

    def replace(
        self,
        rows: DataFrame,
        partitions: Iterable | None = None,
        batch_id: int | None = None,
        check: Callable[[DataFrame], None] | None = None,
    ) -> None:
        """Overwrite the given partitions, or the whole table, with ``rows``.

        A listed partition with no new rows ends up empty. ``check`` validates the written files before
        they are published and can abort the commit by raising.
        """
        if not self.has_batch(batch_id):
            dropped = None if partitions is None else [str(key) for key in partitions]
            self._commit(
                rows,
                dropped,
                check,
                **({} if batch_id is None else {"last_batch": batch_id}),
            )

    def replace_by_parts(self, parts: Mapping[str, DataFrame]) -> None:
        """Overwrite the whole table with one DataFrame per partition, all sharing the same schema.

        Each partition is written separately, so tasks do not have to buffer and sort rows by partition.
        """
        head, folder, (column,) = (
            self._head(),
            OwnedFolder(self._data, "write_id="),
            self.partition_by,
        )
        for key, rows in parts.items():
            rows.write.parquet(f"{folder.path}/{column}={key}")
        self._publish(
            head, folder, StructType(list(rows.schema)).add(column, "string"), None
        )

    def merge(
        self,
        changes: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        batch_id: int | None = None,
    ) -> None:
        """Upsert by rewriting the affected partitions as ``combine(changes + stored)``."""
        if not self.has_batch(batch_id):
            affected = self.partitions_of(changes) if self.partition_by else None
            self.replace(
                combine(changes.unionByName(self.read_like(changes, affected))),
                affected,
                batch_id,
            )

    def _head(self) -> dict:
        return self._log.latest() or {"writes": {}, "last_batch": -1}

    def _commit(
        self,
        rows: DataFrame,
        dropped: list[str] | None,
        check: Callable[[DataFrame], None] | None = None,
        **meta,
    ) -> None:
        """Write rows to a new folder and publish a version that adds them and removes the ``dropped`` partitions."""
        head = self._head()
        folder = OwnedFolder(self._data, "write_id=")
        skip_rebalance = bool(dropped) and len(dropped) <= _FEW_PARTITIONS
        output = (
            _rebalance(rows, self.partition_by)
            if self.rebalance and not skip_rebalance
            else rows
        )
        output.write.mode("append").partitionBy(*self.partition_by).parquet(folder.path)
        if check:
            check(self.spark.read.schema(rows.schema).parquet(folder.path))
        self._publish(head, folder, rows.schema, dropped, **meta)

    def _publish(
        self,
        head: dict,
        folder: OwnedFolder,
        schema: StructType,
        dropped: list[str] | None,
        **meta,
    ) -> None:
        writes = (
            {}
            if dropped is None
            else {
                key: head["writes"][key] for key in head["writes"].keys() - set(dropped)
            }
        )
        written = self._partitions_in(folder)
        for key in written:
            writes[key] = [*writes.get(key, ()), folder.id]
        self._log.commit(
            head
            | {"schema": schema.jsonValue(), "writes": writes, "written": written}
            | meta
        )
        self._own_writes[folder] = float("inf")
        self.free_replaced(_GRACE_S)

    def _partitions_in(self, folder: Location) -> list[str]:
        if not self.partition_by:
            return [_WHOLE_TABLE]
        prefix = f"{self.partition_by[0]}="
        return [
            name.removeprefix(prefix)
            for name in folder.names()
            if name.startswith(prefix)
        ]


class PatchableTable(VersionedTable):
    """A merge-on-read table that can replace the rows for a few ``key`` values without rewriting the rest.

    A patch appends its rows plus one tombstone per key and partition, which supersedes all earlier rows.
    Readers apply the tombstones, and a partition with many patches is compacted.
    """

    def __init__(self, spark: SparkSession, path: str, partition: str, key: str):
        super().__init__(spark, path, [partition])
        self.key = key

    def _patched(
        self, partitions: Iterable | None, write_threshold: int = 1
    ) -> list[str]:
        writes = self._head()["writes"]
        selected = (
            writes.keys()
            if partitions is None
            else writes.keys() & set(map(str, partitions))
        )
        return [
            partition
            for partition in selected
            if len(writes[partition]) > write_threshold
        ]

    def read(self, partitions: Iterable | None = None) -> DataFrame:
        rows, (partition,) = (
            super().read(partitions).filter("NOT _is_mark"),
            self.partition_by,
        )
        if patched := self._patched(partitions):
            deletes = (
                super()
                .read(patched)
                .filter("_is_mark")
                .groupBy(partition, self.key)
                .agg(F.max("_patch"))
            )
            same_key = (F.col(partition) == F.col("_in")) & F.col(self.key).eqNullSafe(
                F.col("_of")
            )
            rows = rows.join(
                deletes.toDF("_in", "_of", "_by"),
                same_key & (F.col("_patch") < F.col("_by")),
                "left_anti",
            )
        return rows.drop("_is_mark", "_patch")

    def replace(
        self,
        rows: DataFrame,
        partitions: Iterable | None = None,
        batch_id: int | None = None,
    ) -> None:
        super().replace(self._stamped(rows, -1), partitions, batch_id)

    def patch(
        self, rows: DataFrame, keys: DataFrame, partitions: Iterable[int], batch_id: int
    ) -> None:
        """Replace the existing rows for ``keys`` in the given partitions with ``rows``."""
        stored = F.lit(sorted(set(partitions) & set(map(int, self.partitions())))).cast(
            "array<bigint>"
        )
        deletes = self._stamped(
            keys.select(self.key, F.explode(stored).alias(self.partition_by[0])),
            batch_id,
            True,
        )
        super().replace(
            self._stamped(rows, batch_id).unionByName(
                deletes, allowMissingColumns=True
            ),
            (),
            batch_id,
        )
        if fragmented := self._patched(None, _MAX_WRITES_PER_PARTITION):
            self.replace(self.read(fragmented), fragmented)

    @staticmethod
    def _stamped(
        rows: DataFrame, patch_id: int, is_tombstone: bool = False
    ) -> DataFrame:
        return rows.withColumns(
            {"_is_mark": F.lit(is_tombstone), "_patch": F.lit(patch_id).cast("bigint")}
        )


class AppendedTable:
    """An append-only table written in micro-batches. Downstream queries read its log instead of listing files."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        file_format: str = "parquet",
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.schema = schema
        self.file_format = file_format
        self.partition_by = tuple(partition_by)
        self._path = f"{path}/data"
        prepare_output(spark, self._path)

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Append a micro-batch unless it is already committed. Batch IDs must have no gaps."""
        output = _rebalance(rows.select(*self.schema.names), self.partition_by)
        commit_batch(
            output,
            self._path,
            batch_id,
            self.file_format,
            partition_by=self.partition_by,
        )

    def read(self) -> DataFrame:
        """Read all committed rows. Spark can only discover the partition columns once data files exist."""
        df = self._load(self.spark.read)
        columns = (
            (F.col(field.name) if field.name in df.columns else F.lit(None), field)
            for field in self.schema
        )
        return df.select(
            *(
                column.cast(field.dataType).alias(field.name)
                for column, field in columns
            )
        )

    def stream(self, **options: str) -> DataFrame:
        """Stream the committed rows. The streaming reader needs the partition columns declared and puts them last."""
        return self._load(
            self.spark.readStream.options(**options), *self.partition_by
        ).select(*self.schema.names)

    def _load(self, reader, *partition_cols: str) -> DataFrame:
        data_cols = [
            name for name in self.schema.names if name not in self.partition_by
        ]
        reader = reader.format(self.file_format).options(
            **csv_format.read_options(self.file_format)
        )
        return reader.schema(
            StructType([self.schema[name] for name in (*data_cols, *partition_cols)])
        ).load(self._path)
