"""Archiving of consumed snapshot files to keep the inbox small."""

from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from steerline.sources.deliveries import list_deliveries, stream_deliveries
from steerline.sources.json_snapshots import is_snapshot_name
from steerline.storage.folders import Location
from steerline.storage.tables import VersionedTable
from steerline.streaming.ingest import FILE_COLUMNS, SnapshotLoader


class InboxLoader(SnapshotLoader):
    """Loads the ``*.json`` files in an inbox, then moves them to the ``archive`` folder if one is given.

    Each batch records its file list, commits the records, and only then moves the files. It completes after the
    move, so the next run finishes an interrupted one. Spark's ``cleanSource`` would leave behind the last batch and
    anything interrupted by a crash. Every consumed file is moved, including error responses, corrupt or empty files
    and duplicates. No file is deleted or overwritten: if its archive path exists, the batch ID is appended.

    Files must appear in the inbox atomically and under a previously unused path, see
    :mod:`steerline.sources.deliveries`. Without an archive, empty files are skipped.
    """

    columns = ("delivery", *FILE_COLUMNS)

    def __init__(
        self, spark: SparkSession, inbox: str, root: str, archive: str | None = None
    ):
        super().__init__(spark, root)
        self.inbox = Location(spark, inbox)
        self.moved_to = Location(spark, archive) if archive else None
        self.taken = VersionedTable(spark, f"{root}/taken")
        if not self.inbox.exists():
            raise FileNotFoundError(f"the inbox {inbox} does not exist")
        if self.moved_to and f"{self.moved_to.uri()}/".startswith(
            f"{self.inbox.uri()}/"
        ):
            raise ValueError("the archive must lie outside the inbox")

    def stream(
        self, files_per_batch: int | None = None, backlog: bool = False
    ) -> DataFrame:
        """Return the input stream to pass to :meth:`start` or :meth:`run`.

        With ``backlog``, each call has the executors list all pending files into a manifest, and the stream
        consumes those files. Use the same setting for every run on a given root.
        """
        manifest_dir = f"{self.root}/notes" if backlog else None
        return stream_deliveries(
            self.spark, self.inbox.path, "*.json", files_per_batch, manifest_dir
        )

    def _empty_files(self, batch: DataFrame) -> DataFrame:
        """Return the empty files that have no earlier delivery of the same name pending for a later batch."""
        files = list_deliveries(self.spark, self.inbox.path).filter(is_snapshot_name())
        join_keys = ["feed_id", "file_name"]
        arrival_order = F.struct("modified_at", "file_id")
        pending = files.filter(F.col("length") > 0).join(
            batch.select("delivery"), "delivery", "left_anti"
        )
        first_pending = pending.groupBy(join_keys).agg(
            F.min(arrival_order).alias("next")
        )
        empty = files.filter(F.col("length") == 0).join(
            first_pending, join_keys, "left"
        )
        return empty.filter(
            F.coalesce(arrival_order < F.col("next"), F.lit(True))
        ).drop("length", "next")

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        if not self.moved_to:
            super().absorb(batch, batch_id)
            return
        if not self.ledger.has_batch(batch_id):
            empty = self._empty_files(batch).withColumn("body", F.lit(""))
            self.taken.replace(
                batch.drop("body").unionByName(empty, allowMissingColumns=True),
                batch_id=batch_id,
            )
            super().absorb(
                batch.unionByName(self.taken.read().filter(F.col("body") == "")),
                batch_id,
            )
        self.move_taken(batch_id)

    def move_taken(self, batch_id: int) -> None:
        """Archive the files of a committed batch that are still in the inbox. The moves run on the executors."""
        inbox_uri = self.inbox.uri()
        archive_uri = self.moved_to.uri()

        def move_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            (file_system, inbox), (_, archive) = map(
                FileSystem.from_uri, (inbox_uri, archive_uri)
            )
            for batch in batches:
                for delivery in batch["delivery"].to_pylist():
                    source, target = file_system.get_file_info(
                        [f"{inbox}/{delivery}", f"{archive}/{delivery}"]
                    )
                    while source.is_file and target.is_file:
                        target = file_system.get_file_info(f"{target.path}.{batch_id}")
                    if source.is_file:
                        file_system.create_dir(target.path.rpartition("/")[0])
                        file_system.move(source.path, target.path)
                yield batch

        num_partitions = self.spark.sparkContext.defaultParallelism
        deliveries = (
            self.taken.read().select("delivery").repartition(num_partitions, "delivery")
        )
        deliveries.mapInArrow(move_files, "delivery string").write.format("noop").mode(
            "append"
        ).save()
