"""Streaming jobs that maintain tables of current vehicle positions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from steerline.analytics.current import (
    filter_successful_snapshots,
    get_latest_snapshots,
)
from steerline.functions import checks
from steerline.functions.clock import floor_div
from steerline.schema import MAP_FIELDS
from steerline.storage.folders import materialize
from steerline.storage.tables import VersionedTable
from steerline.streaming.job import StreamJob

# Snapshot state is partitioned into blocks of consecutive IDs, so that a batch rewrites few partitions.
_IDS_PER_BLOCK = 8192
_NUM_BLOCKS = 1024

_RECORD_COLUMNS = ("record_id", "snapshot_id", *MAP_FIELDS)


def log_and_records(log: DataFrame, records: DataFrame) -> DataFrame:
    """Union the log and record streams into the input for :class:`LivePositions`. Log rows have no ``record_id``."""
    entries = log.select("feed_id", "snapshot_id", "captured_at", "message")
    return entries.unionByName(
        records.select(*_RECORD_COLUMNS), allowMissingColumns=True
    )


class LivePositions(StreamJob):
    """Consumes the log and the records, replacing all of a feed's rows with its latest successful snapshot.

    Alongside its records, each feed has a marker row with a null ``record_id`` that tracks the snapshot even if it
    was empty. Feeds are partitioned into ``buckets``, and only changed buckets are rewritten.

    A snapshot's records may arrive before or after its log row. A state table holds the logged IDs and buffers
    records still waiting for their log row. All other records are discarded, so a batch never scans history.
    """

    columns = ("feed_id", "captured_at", "message", *_RECORD_COLUMNS)

    def __init__(self, spark: SparkSession, root: str, buckets: int = 64):
        super().__init__(spark, root)
        self.buckets = buckets
        self.table = VersionedTable(spark, f"{root}/positions", ["bucket"])
        self.snapshots = VersionedTable(spark, f"{root}/snapshots", ["block"])

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        if self.snapshots.has_batch(batch_id):
            return
        incoming = batch.withColumn(
            "block",
            F.pmod(floor_div("snapshot_id", _IDS_PER_BLOCK), F.lit(_NUM_BLOCKS)),
        )
        updates = materialize(
            incoming.drop("record_id", *MAP_FIELDS).distinct(), "news"
        )
        blocks = self.snapshots.partitions_of(updates)
        incoming = incoming.select(*_RECORD_COLUMNS, "block")
        state = self.snapshots.read_like(incoming, blocks)
        records = incoming.unionByName(state).filter(F.col("record_id").isNotNull())
        if not self.table.has_batch(batch_id):
            self._refresh(updates, records.drop("block"), batch_id)

        logged = updates.filter(F.col("feed_id").isNotNull()).select(
            "snapshot_id", "block"
        )
        logged = logged.unionByName(
            state.filter(F.col("record_id").isNull()).select(*logged.columns)
        ).distinct()
        pending = records.join(logged, "snapshot_id", "left_anti")
        self.snapshots.replace(
            pending.unionByName(logged, allowMissingColumns=True), blocks, batch_id
        )

    def _refresh(self, updates: DataFrame, records: DataFrame, batch_id: int) -> None:
        """Rewrite the feeds whose current snapshot has changed or received more records."""
        candidates = filter_successful_snapshots(
            updates.filter(F.col("feed_id").isNotNull())
        ).drop("message", "block")
        existing = self.table.read_like(
            candidates.withColumn("record_id", F.lit(0))
        ).filter(F.col("record_id").isNull())
        latest = get_latest_snapshots(
            candidates.unionByName(existing.select(*candidates.columns))
        )
        with_new_records = updates.filter(F.col("feed_id").isNull()).select(
            "snapshot_id"
        )
        changed = latest.join(
            existing.join(with_new_records, "snapshot_id", "left_anti"),
            "snapshot_id",
            "left_anti",
        )
        markers = materialize(
            changed.withColumn("bucket", F.pmod("feed_id", F.lit(self.buckets))),
            "heads",
        )

        buckets = self.table.partitions_of(markers)
        stored = self.table.read_like(records.join(markers, "snapshot_id"), buckets)
        all_records = records.unionByName(
            stored.select(*_RECORD_COLUMNS).filter(F.col("record_id").isNotNull())
        )
        refreshed = all_records.join(markers, "snapshot_id").unionByName(
            markers, allowMissingColumns=True
        )
        self.table.replace(
            refreshed.unionByName(stored.join(markers, "feed_id", "left_anti")),
            buckets,
            batch_id,
        )

    def result(self) -> DataFrame:
        """Return the records of each feed's current snapshot."""
        records = self.table.read().filter(F.col("record_id").isNotNull())
        return records.select(
            "record_id", "feed_id", "snapshot_id", "captured_at", *MAP_FIELDS
        )


class LastPositions(StreamJob):
    """Tracks each vehicle's last known position, retaining it after the vehicle drops out of the feed.

    The table has one row per vehicle, and nearly every vehicle is in every batch, so it is fully rewritten.
    """

    _FIX = (
        "record_id",
        "feed_id",
        "linha",
        "latitude",
        "longitude",
        "velocidade",
        "datahora",
    )
    columns = ("codigo", "captured_at", *_FIX)

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.table = VersionedTable(spark, f"{root}/positions")

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        changes = batch.filter(
            checks.has_vehicle() & checks.has_valid_position() & ~checks.is_future()
        ).select(
            "codigo",
            *self._FIX,
            F.col("captured_at").alias("first_seen"),
            F.col("captured_at").alias("last_seen"),
            F.lit(1).cast("bigint").alias("n_records"),
        )
        self.table.merge(changes, self._combine, batch_id)

    def _combine(self, rows: DataFrame) -> DataFrame:
        latest_fix = F.max_by(
            F.struct(*self._FIX), F.struct("datahora", F.bitwise_not("record_id"))
        )
        return (
            rows.groupBy("codigo")
            .agg(
                latest_fix.alias("fix"),
                F.min("first_seen").alias("first_seen"),
                F.max("last_seen").alias("last_seen"),
                F.sum("n_records").alias("n_records"),
            )
            .select("codigo", "fix.*", "first_seen", "last_seen", "n_records")
        )

    def result(self) -> DataFrame:
        """Return one row per vehicle."""
        return self.table.read()
