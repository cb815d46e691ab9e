"""A backoff model that predicts the mean label of the most specific group with enough examples."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from steerline.storage.tables import VersionedTable


class BackoffModel:
    """Label means over increasingly fine groupings, each shrunk toward the previous level's estimate.

    ``levels`` lists the features of each grouping, from coarse to fine. A group with ``smoothing``
    examples has the same weight as the previous estimate, and an unseen group leaves it unchanged.
    Fitting is a single aggregation, and model size scales with map coverage rather than record count.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        levels: Sequence[Sequence[Column | str]],
        smoothing: float,
        default: float,
    ):
        self.table = VersionedTable(spark, path, ["level"], rebalance=False)
        self.keys = [
            F.xxhash64(F.lit(level), *features)
            for level, features in enumerate([[], *levels])
        ]
        self.smoothing = smoothing
        self.default = default

    def fit(self, examples: DataFrame, label: Column) -> "BackoffModel":
        """Fit on the examples with a non-null label and save the model."""
        labels_by_level = examples.filter(label.isNotNull()).select(
            label.cast("double").alias("label"),
            F.posexplode(F.array(*self.keys)).alias("level", "key"),
        )
        self.table.replace(
            labels_by_level.groupBy("level", "key").agg(
                F.count("*").alias("n"), F.sum("label").alias("total")
            )
        )
        return self

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the prediction as ``output_col``. It is never null or outside the range of the training labels."""
        global_stats = self.table.read([0]).first()
        predictions = df.withColumn(
            output_col,
            F.lit(
                global_stats.total / global_stats.n
                if global_stats
                else float(self.default)
            ),
        )
        for level, key in enumerate(self.keys[1:], 1):
            group_stats = self.table.read([level]).select(
                *(F.col(column).alias(f"_{column}") for column in ("key", "n", "total"))
            )
            smoothed_mean = (F.col("_total") + self.smoothing * F.col(output_col)) / (
                F.col("_n") + self.smoothing
            )
            predictions = (
                predictions.join(group_stats, key == F.col("_key"), "left")
                .withColumn(output_col, F.coalesce(smoothed_mean, F.col(output_col)))
                .drop(*group_stats.columns)
            )
        return predictions
