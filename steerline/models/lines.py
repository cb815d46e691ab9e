"""Line classification from a vehicle's path alone, using naive Bayes over grid cells."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from steerline.analytics.fixes import get_valid_fixes
from steerline.functions import checks, geo
from steerline.functions.clock import HOUR, period_start
from steerline.operators.picking import mode_per_group
from steerline.storage.folders import materialize
from steerline.storage.tables import VersionedTable

_CELLS_PER_DEGREE = 512

# Pseudo-count per line, distributed like overall traffic, so a rare line is not predicted from a few chance matches.
_PRIOR_FIXES = 100


class LineModel:
    """Naive Bayes classifier based on fix counts per line and grid cell.

    A path is scored only against lines observed in at least one of its cells. The remaining cells
    contribute a constant per fix to each line's score, which is added afterwards.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = VersionedTable(spark, path)

    def fit(self, fixes: DataFrame) -> "LineModel":
        """Fit on the fixes that report a line and save the model."""
        self.table.replace(
            fixes.filter(checks.has_line())
            .groupBy("linha", geo.cell_id(_CELLS_PER_DEGREE).alias("cell"))
            .count()
        )
        return self

    def predict(self, fixes: DataFrame, path_keys: list[str]) -> DataFrame:
        """Return each path's ``n_fixes`` and ``predicted`` line (the most frequent line if all cells are unseen)."""
        counts = self.table.read()
        line_totals = counts.groupBy("linha").agg(F.sum("count").alias("line_fixes"))
        line_fixes = F.col("line_fixes")
        total_fixes, most_frequent_line = line_totals.agg(
            F.sum(line_fixes), F.min_by("linha", F.struct(-line_fixes, "linha"))
        ).first()
        cell_totals = counts.groupBy("cell").agg(F.sum("count").alias("cell_fixes"))
        log_lift = F.log1p(
            F.col("count") * (total_fixes or 0) / (_PRIOR_FIXES * F.col("cell_fixes"))
        )
        cell_lifts = counts.join(cell_totals, "cell").select(
            "cell", "linha", log_lift.alias("lift")
        )

        visits = fixes.groupBy(
            *path_keys, geo.cell_id(_CELLS_PER_DEGREE).alias("cell")
        ).agg(F.count("*").alias("n"))
        n_known = F.sum(F.when(F.col("cell_fixes").isNotNull(), F.col("n")))
        paths = (
            visits.join(cell_totals, "cell", "left")
            .groupBy(*path_keys)
            .agg(F.sum("n").alias("n_fixes"), n_known.alias("n_known"))
        )
        candidates = (
            visits.join(cell_lifts, "cell")
            .groupBy(*path_keys, "linha")
            .agg(F.sum(F.col("n") * F.col("lift")).alias("lift"))
            .join(line_totals, "linha")
        )
        score = (
            F.col("lift")
            - F.col("n_known") * F.log(line_fixes + _PRIOR_FIXES)
            + F.log(line_fixes)
        )
        best_line = F.coalesce(
            F.min_by("linha", F.struct(-score, "linha")),
            F.lit(most_frequent_line).cast("string"),
        )
        return (
            paths.join(candidates, path_keys, "left")
            .groupBy(*path_keys, "n_fixes")
            .agg(best_line.alias("predicted"))
        )


def predict_lines(
    positions: DataFrame, train_before: datetime, path: str, min_fixes: int = 10
) -> DataFrame:
    """Return the most-reported and predicted line per vehicle-hour with enough fixes, from ``train_before`` onward."""
    fixes = materialize(get_valid_fixes(positions, "captured_at", "linha"), "fixes")
    model = LineModel(positions.sparkSession, path).fit(
        fixes.filter(F.col("captured_at") < train_before)
    )
    keys = ["codigo", "hour_start"]
    test_fixes = fixes.filter(F.col("captured_at") >= train_before).withColumn(
        "hour_start", period_start("captured_at", HOUR)
    )
    reported_lines = mode_per_group(test_fixes, keys, "linha").withColumnRenamed(
        "linha", "actual"
    )
    return (
        model.predict(test_fixes.select(*keys, "latitude", "longitude"), keys)
        .filter(F.col("n_fixes") >= min_fixes)
        .join(reported_lines, keys, "left")
        .select(*keys, "n_fixes", "actual", "predicted")
    )
