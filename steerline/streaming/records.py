"""Record-level streaming jobs: deduplication and route lookup."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from steerline.analytics.catalogue import ROUTE_ID, check_routes
from steerline.analytics.fixes import deduplicate_fixes
from steerline.functions import checks
from steerline.functions.clock import HOUR, MILLIS, floor_div, period_no
from steerline.schema import POSITION_FIELDS
from steerline.storage.folders import materialize
from steerline.storage.tables import VersionedTable
from steerline.streaming.job import DEFAULT_INTERVAL, FileSink, StreamJob, StreamRunner

# Fix times outside the years 2000 to 2099 are invalid; those rows are hashed by vehicle into negative partitions.
_VALID_EPOCH_RANGE_MS = (946_684_800_000, 4_102_444_800_000)
_INVALID_TIME_PARTITIONS = 8


class FixDeduplicator(StreamJob):
    """Appends each fix once, no matter how long the feed keeps repeating it.

    The output table doubles as the deduplication state. It is partitioned by fix time, so a batch reads
    only the two key columns of the periods its fixes fall in, semi-joined to the batch's own keys.
    Records without a vehicle or fix time are always appended.
    """

    columns = ("record_id", "captured_at", *POSITION_FIELDS)

    def __init__(self, spark: SparkSession, root: str, period_s: int = HOUR):
        super().__init__(spark, root)
        self.period_s = period_s
        self.table = VersionedTable(spark, f"{root}/fixes", ["period"], rebalance=False)

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        if self.table.has_batch(batch_id):
            return
        has_key = checks.has_vehicle() & F.col("datahora").isNotNull()
        period = (
            F.when(~has_key, period_no("captured_at", self.period_s))
            .when(
                F.col("datahora").between(*_VALID_EPOCH_RANGE_MS),
                floor_div("datahora", self.period_s * MILLIS),
            )
            .otherwise(
                -1 - F.pmod(F.xxhash64("codigo"), F.lit(_INVALID_TIME_PARTITIONS))
            )
        )
        records = batch.withColumn("period", period)
        new_fixes = deduplicate_fixes(records.filter(has_key))
        if self.table.exists():
            key_columns = ["codigo", "datahora"]
            batch_keys = materialize(
                records.filter(has_key).select(*key_columns, "period").distinct(),
                "fixes",
            )
            existing_keys = (
                self.table.read(self.table.partitions_of(batch_keys))
                .select(*key_columns)
                .join(batch_keys, key_columns, "left_semi")
            )
            new_fixes = new_fixes.join(existing_keys, key_columns, "left_anti")
        self.table.append(records.filter(~has_key).unionByName(new_fixes), batch_id)

    def result(self) -> DataFrame:
        """Return the first record of each fix."""
        return self.table.read().drop("period")


class RouteLookup(StreamRunner):
    """Validates incoming records against the route catalogue and the line menu using stream-static joins."""

    columns = ("record_id", "linha", ROUTE_ID)

    def __init__(
        self, spark: SparkSession, root: str, routes: DataFrame, line_menu: DataFrame
    ):
        super().__init__(spark, root)
        self.routes = routes
        self.menu = line_menu
        self._sink = FileSink(spark, root)

    def start(
        self, stream: DataFrame, interval: str | None = DEFAULT_INTERVAL
    ) -> StreamingQuery:
        checked_df = check_routes(stream.select(*self.columns), self.routes, self.menu)
        return self._sink.start(checked_df.drop(ROUTE_ID), interval)

    def result(self) -> DataFrame:
        """Return one row per input record."""
        return self._sink.read(
            "record_id bigint, linha string, route_status string, route_linha string, listed boolean"
        )
