"""Fleet size, activity and speed metrics."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from steerline.analytics.fixes import fixes
from steerline.functions import checks
from steerline.functions.clock import MINUTE, period_start, utc_day, utc_hour
from steerline.operators.quantiles import exact_quantiles
from steerline.storage.folders import materialize
from steerline.storage.tables import VersionedTable

# A sketch retains 2**14 hashes: it is exact up to that cardinality, with about 0.8% relative error beyond.
_SKETCH_BITS = 14


def speed_aggregates() -> list[Column]:
    """Return additive partial aggregates for counting records and averaging valid speeds."""
    speed = F.when(checks.has_valid_speed(), F.col("velocidade"))
    return [
        F.count("*").alias("n_records"),
        F.sum(speed).alias("speed_sum"),
        F.count(speed).alias("n_speeds"),
    ]


def mean_speed() -> Column:
    """Compute the mean speed from the output of :func:`speed_aggregates`, or null if there are no valid speeds."""
    return F.try_divide(F.sum("speed_sum"), F.sum("n_speeds")).alias("mean_speed")


def compute_fleet_rollup(positions: DataFrame) -> DataFrame:
    """Roll up record count, vehicle count and mean speed by day, line and direction, with subtotals and a grand total.

    ``depth`` is the number of grouping columns, which distinguishes a subtotal from a null key. Records
    are pre-aggregated to one row per vehicle and group, so only those rows are replicated per grouping set.
    """
    dimensions = ["day", "linha", "sentido"]
    per_vehicle = (
        positions.withColumn("day", utc_day("captured_at"))
        .groupBy(*dimensions, "codigo")
        .agg(*speed_aggregates())
    )
    metrics = [
        F.coalesce(F.sum("n_records"), F.lit(0)).alias("n_records"),
        F.count_distinct("codigo").alias("n_vehicles"),
        mean_speed(),
    ]
    depth = (len(dimensions) - F.bit_count(F.grouping_id())).alias("depth")
    by_level = per_vehicle.groupingSets(
        [dimensions[:3], dimensions[:2], dimensions[:1]], *dimensions
    ).agg(depth, *metrics)
    grand_total = per_vehicle.agg(F.lit(0).alias("depth"), *metrics)
    return by_level.unionByName(grand_total, allowMissingColumns=True).select(
        "depth", *dimensions, *grand_total.columns[1:]
    )


def peak_fleet(positions: DataFrame) -> DataFrame:
    """Find each line's peak minute per day and rank that day's lines by peak vehicle count, excluding frozen vehicles."""
    in_service = positions.filter(
        checks.has_vehicle() & checks.has_line() & checks.is_timely(10 * MINUTE)
    )
    vehicle_counts = in_service.groupBy(
        "linha", period_start("captured_at", MINUTE).alias("minute")
    ).agg(F.count_distinct("codigo").alias("vehicles"))
    peaks = vehicle_counts.groupBy("linha", utc_day("minute").alias("day")).agg(
        F.max("vehicles").alias("peak_vehicles"),
        F.min_by("minute", F.struct(-F.col("vehicles"), "minute")).alias("peak_at"),
        F.count("*").alias("active_minutes"),
        F.avg("vehicles").alias("mean_vehicles"),
    )
    higher_peaks_window = (
        Window.partitionBy("day")
        .orderBy(F.desc("peak_vehicles"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    ranks = (
        peaks.groupBy("day", "peak_vehicles")
        .count()
        .select(
            "day",
            "peak_vehicles",
            (F.coalesce(F.sum("count").over(higher_peaks_window), F.lit(0)) + 1).alias(
                "day_rank"
            ),
        )
    )
    return peaks.join(ranks, ["day", "peak_vehicles"]).select(
        *peaks.columns, "day_rank"
    )


def compute_line_speed_stats(positions: DataFrame) -> DataFrame:
    """Per line, direction and hour of the day: the share of standing fixes and exact quantiles of the rest."""
    keys = ["linha", "sentido", "hour_of_day"]
    is_valid = (
        checks.has_line() & checks.has_valid_direction() & checks.has_valid_speed()
    )
    histogram = materialize(
        fixes(positions, is_valid, "linha", "sentido", "velocidade")
        .withColumn("hour_of_day", utc_hour(F.timestamp_millis("datahora")))
        .groupBy(*keys, "velocidade")
        .count(),
        "speeds",
    )
    speed, count = F.col("velocidade"), F.col("count")
    n_moving = F.sum(F.when(speed > 0, count).otherwise(0))
    totals = histogram.groupBy(*keys).agg(
        F.sum(count).alias("n_fixes"),
        ((F.sum(count) - n_moving) / F.sum(count)).alias("stopped_share"),
        F.try_divide(F.sum(speed * count), n_moving).alias("mean_speed"),
    )
    moving_histogram = histogram.withColumn(
        "count", F.when(speed > 0, count).otherwise(0)
    )
    quantiles = exact_quantiles(
        moving_histogram,
        keys,
        "velocidade",
        F.floor(speed / 5),
        {"p15": 0.15, "p50": 0.5, "p85": 0.85},
    )
    return totals.join(quantiles.drop("n"), keys, "left")


class ActivitySketches:
    """Mergeable sketches per line and day for approximate distinct counts over any date range.

    Theta sketches retain the smallest hashes, so they are unaffected by duplicates or merge order.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = VersionedTable(spark, path, ["day"])

    def write(self, positions: DataFrame, days: list | None = None) -> None:
        """Build sketches and overwrite the given day partitions, or the whole table if ``days`` is None."""
        records = positions.filter(checks.has_vehicle() & checks.has_line()).withColumn(
            "day", utc_day("captured_at")
        )
        if days is not None:
            records = records.filter(F.col("day").isin(days))
        fix_hash = F.when(
            F.col("datahora").isNotNull(), F.xxhash64("codigo", "datahora")
        )
        sketches = records.groupBy("linha", "day").agg(
            F.count("*").alias("n_records"),
            F.theta_sketch_agg(F.xxhash64("codigo"), _SKETCH_BITS).alias("vehicles"),
            F.theta_sketch_agg(fix_hash, _SKETCH_BITS).alias("fixes"),
        )
        self.table.replace(sketches, days)

    def estimates(self, days: list | None = None) -> DataFrame:
        """Return record counts and estimated distinct vehicles and fixes per line and day, per line, per day and overall."""
        sketches = self.table.read(days)
        metrics = [F.coalesce(F.sum("n_records"), F.lit(0)).alias("n_records")]
        for name in ("vehicles", "fixes"):
            metrics.append(
                F.theta_sketch_estimate(F.theta_union_agg(name, _SKETCH_BITS)).alias(
                    f"est_{name}"
                )
            )
        scope = F.lit(["line_day", "line", "day"])[F.grouping_id().cast("int")].alias(
            "scope"
        )
        by_scope = sketches.groupingSets(
            [["linha", "day"], ["linha"], ["day"]], "linha", "day"
        ).agg(scope, *metrics)
        grand_total = sketches.agg(F.lit("all").alias("scope"), *metrics)
        all_scopes = by_scope.unionByName(grand_total, allowMissingColumns=True)
        return all_scopes.select(
            "scope", "linha", "day", "n_records", "est_vehicles", "est_fixes"
        )
