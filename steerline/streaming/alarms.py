"""Alarms for feeds that stop delivering data, whose maps would otherwise keep showing stale positions."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from steerline.functions.clock import MINUTE, period_no
from steerline.storage.folders import materialize
from steerline.storage.tables import AppendedTable, VersionedTable
from steerline.streaming.job import DEFAULT_INTERVAL, StreamJob

_ALARM_SCHEMA = "feed_id bigint, silent_since timestamp, serving_since timestamp, last_good timestamp, n_snapshots bigint"


class FeedAlarms(StreamJob):
    """Monitors the snapshot log and raises one alarm when a feed has no successful snapshot for ``silent_minutes``.

    Monitoring starts at a feed's first row of any kind, so a feed that only sends errors also raises an alarm.
    The clock is the latest arrival time in whole minutes, so a delayed snapshot still counts as activity. A row
    without a feed is a heartbeat that advances the clock even when all feeds are silent. ``grace_minutes`` must
    cover the log's write latency; any later row is treated as arriving just within the grace period.
    """

    columns = ("feed_id", "arrived_at", "message")

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        silent_minutes: int = 5,
        grace_minutes: int = 1,
    ):
        super().__init__(spark, root)
        self.silent_minutes = silent_minutes
        self.grace_minutes = grace_minutes
        self.alarms = AppendedTable(
            spark, f"{root}/alarms", StructType.fromDDL(_ALARM_SCHEMA)
        )
        self.stretches = VersionedTable(spark, f"{root}/stretches")
        self.feeds = VersionedTable(spark, f"{root}/feeds")

    def watch(self, log: DataFrame, interval: str = DEFAULT_INTERVAL) -> StreamingQuery:
        """Start monitoring a streaming log, adding wall-clock heartbeats."""
        heartbeats = (
            self.spark.readStream.format("rate")
            .load()
            .select(F.col("timestamp").alias("arrived_at"))
        )
        return self.start(
            log.select(*self.columns).unionByName(heartbeats, allowMissingColumns=True),
            interval,
        )

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        if self.feeds.has_batch(batch_id):
            return
        success_time = F.when(F.col("message").isNull(), F.col("arrived_at"))
        minute_stats = batch.groupBy(
            "feed_id", period_no("arrived_at", MINUTE).alias("minute")
        ).agg(
            F.min("arrived_at").alias("first_row"),
            F.min(success_time).alias("serving_since"),
            F.max(success_time).alias("last_good"),
            F.count(success_time).alias("n_snapshots"),
        )
        minute_stats = materialize(minute_stats, "minutes")
        seen = minute_stats.select("feed_id", "minute")
        known = self.feeds.read_like(seen)
        if not self.stretches.has_batch(batch_id):
            previous, latest = (
                rows.agg(F.max("minute")).first()[0]
                for rows in (known, known.unionByName(seen))
            )
            sessions = materialize(
                self._stretches(minute_stats, known, previous), "stretches"
            )
            timed_out = F.col(
                "last_minute"
            ) + self.silent_minutes + self.grace_minutes < F.lit(latest)
            alarms = sessions.filter(timed_out).withColumn(
                "silent_since", F.coalesce("last_good", "first_row")
            )
            self.alarms.append(alarms, batch_id)
            self.stretches.replace(sessions.filter(~timed_out), batch_id=batch_id)
        self.feeds.merge(
            seen,
            lambda rows: rows.groupBy("feed_id").agg(F.max("minute").alias("minute")),
            batch_id,
        )

    def _stretches(
        self, minute_stats: DataFrame, known: DataFrame, clock_minute: int | None
    ) -> DataFrame:
        """Sessionize feed activity that has not raised an alarm yet. The windows hold one row per feed and minute."""
        is_first = F.col("minute") == F.min("minute").over(
            Window.partitionBy("feed_id")
        )
        clamped_minute = F.greatest(
            "minute", F.lit(clock_minute).cast("bigint") - self.grace_minutes
        )
        activity = (
            minute_stats.filter(F.col("feed_id").isNotNull())
            .join(
                known.select("feed_id", F.lit(True).alias("is_known")),
                "feed_id",
                "left",
            )
            .withColumn("starts_watch", is_first & F.col("is_known").isNull())
            .filter(F.col("starts_watch") | (F.col("n_snapshots") > 0))
            .withColumns(
                {"first_minute": clamped_minute, "last_minute": clamped_minute}
            )
            .drop("minute", "is_known", "starts_watch")
        )
        feed_window = Window.partitionBy("feed_id").orderBy(
            "first_minute", "last_minute"
        )
        previous_end = F.max("last_minute").over(
            feed_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return (
            activity.unionByName(self.stretches.read_like(activity))
            .withColumn(
                "begins",
                F.coalesce(
                    F.col("first_minute") - previous_end > self.silent_minutes,
                    F.lit(True),
                ),
            )
            .withColumn("stretch", F.count_if("begins").over(feed_window))
            .groupBy("feed_id", "stretch")
            .agg(
                *(
                    F.min(name).alias(name)
                    for name in ("first_minute", "first_row", "serving_since")
                ),
                *(F.max(name).alias(name) for name in ("last_minute", "last_good")),
                F.sum("n_snapshots").alias("n_snapshots"),
            )
            .drop("stretch")
        )

    def result(self) -> DataFrame:
        """Return one row per alarm with the preceding uptime period, which is null if the feed never succeeded."""
        return self.alarms.read()
