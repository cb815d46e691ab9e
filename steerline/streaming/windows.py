"""Per-line aggregates over event-time (GPS fix) windows. Late records update their window instead of being dropped."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from steerline.functions import checks
from steerline.functions.clock import HOUR, MINUTE, period_no, period_start
from steerline.sources.archive import SCHEMAS
from steerline.storage.folders import materialize
from steerline.storage.tables import AppendedTable, VersionedTable
from steerline.streaming.job import StreamJob

# Maximum difference between GPS fix time and poll time for a record to be aggregated.
ON_TIME_THRESHOLD_S = 10 * MINUTE


class LineWindows(StreamJob):
    """Counts records, distinct vehicles and stopped records per line in five-minute tumbling windows.

    Records that fail the timeliness check are quarantined in ``set_aside``. Counts are stored per vehicle, so the
    distinct count can be updated without the raw records. Each batch recomputes only the windows it affects.
    """

    def __init__(self, spark: SparkSession, root: str, period_s: int = HOUR):
        super().__init__(spark, root)
        self.period_s = period_s
        self.sightings = VersionedTable(
            spark, f"{root}/sightings", ["period"], rebalance=False
        )
        self.windows = VersionedTable(spark, f"{root}/windows", ["period"])
        self.set_aside = AppendedTable(
            spark, f"{root}/set-aside", StructType.fromDDL(SCHEMAS["bus_positions"])
        )

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        is_on_time = F.coalesce(checks.is_timely(ON_TIME_THRESHOLD_S), F.lit(False))
        self.set_aside.append(batch.filter(~is_on_time), batch_id)

        window_start = period_start(F.timestamp_millis("datahora"), 5 * MINUTE).alias(
            "window_start"
        )
        vehicle_counts = (
            batch.filter(is_on_time)
            .groupBy("linha", window_start, "codigo")
            .agg(
                F.count("*").alias("n_records"),
                F.count_if(F.col("velocidade") == 0).alias("n_stopped"),
            )
            .withColumn("period", period_no("window_start", self.period_s))
        )
        periods = self.sightings.append(vehicle_counts, batch_id)
        affected_windows = materialize(
            vehicle_counts.select("window_start").distinct(), "windows"
        )
        updated_totals = (
            self.sightings.read(periods)
            .join(affected_windows, "window_start", "left_semi")
            .groupBy("period", "linha", "window_start")
            .agg(
                F.sum("n_records").alias("n_records"),
                F.count_distinct("codigo").alias("n_vehicles"),
                F.sum("n_stopped").alias("n_stopped"),
            )
        )
        unchanged_totals = self.windows.read_like(updated_totals, periods).join(
            affected_windows, "window_start", "left_anti"
        )
        self.windows.replace(
            updated_totals.unionByName(unchanged_totals), periods, batch_id
        )

    def result(self) -> DataFrame:
        """Return the counts for all windows processed so far."""
        return self.windows.read().drop("period")


class SlidingSpeed(StreamJob):
    """Computes mean and maximum speed per line and direction in 15-minute windows that slide every five minutes."""

    columns = ("captured_at", "linha", "sentido", "velocidade", "datahora")

    def __init__(self, spark: SparkSession, root: str, period_s: int = HOUR):
        super().__init__(spark, root)
        self.period_s = period_s
        self.windows = VersionedTable(spark, f"{root}/windows", ["period"])

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        is_valid = (
            checks.has_line()
            & checks.has_valid_direction()
            & checks.has_valid_speed()
            & checks.is_timely(ON_TIME_THRESHOLD_S)
        )
        window = F.window(F.timestamp_millis("datahora"), "15 minutes", "5 minutes")
        updates = (
            batch.filter(is_valid)
            .select("linha", "sentido", "velocidade", window.alias("window"))
            .select(
                period_no("window.start", self.period_s).alias("period"),
                "linha",
                "sentido",
                F.col("window.start").alias("window_start"),
                F.lit(1).cast("bigint").alias("n_records"),
                F.col("velocidade").alias("speed_sum"),
                F.col("velocidade").alias("max_speed"),
            )
        )
        self.windows.merge(updates, self._combine, batch_id)

    @staticmethod
    def _combine(df: DataFrame) -> DataFrame:
        return df.groupBy("period", "linha", "sentido", "window_start").agg(
            F.sum("n_records").alias("n_records"),
            F.sum("speed_sum").alias("speed_sum"),
            F.max("max_speed").alias("max_speed"),
        )

    def result(self) -> DataFrame:
        """Return the speed statistics for all windows processed so far."""
        mean_speed = (F.col("speed_sum") / F.col("n_records")).alias("mean_speed")
        return self.windows.read().select(
            "linha", "sentido", "window_start", "n_records", mean_speed, "max_speed"
        )
