"""Approximate counts of the busiest map cells, using a fixed-size sketch."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from steerline.functions import checks, geo
from steerline.storage.tables import VersionedTable
from steerline.streaming.job import StreamJob

_CELLS_PER_DEGREE = 1024


class HeavyHitterCells(StreamJob):
    """A mergeable Misra-Gries summary (Agarwal et al., 2012) of record counts per grid cell.

    Each batch is counted exactly and added to the stored counters, which are then all decremented by the
    largest count that does not fit. A stored count therefore never overestimates, and underestimates by at
    most ``1 / (counters + 1)`` of all records. The table has one row, holding the total and the counters.
    """

    columns = ("latitude", "longitude")

    def __init__(self, spark: SparkSession, root: str, counters: int = 4000):
        super().__init__(spark, root)
        self.counters = counters
        self.summary = VersionedTable(spark, f"{root}/summary")

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        """Merge a batch into the summary. The total is counted under a null cell, so it always ranks first."""
        cell = geo.cell_id(_CELLS_PER_DEGREE)
        counts = batch.filter(checks.has_valid_position()).select(
            F.lit(1).cast("bigint").alias("n"),
            F.explode(F.array(cell, F.lit(None))).alias("cell"),
        )
        if self.summary.exists():
            stored = self.summary.read()
            counts = counts.unionByName(stored.select(F.inline("cells")))
            counts = counts.unionByName(
                stored.select(F.col("n_total").alias("n")), allowMissingColumns=True
            )
        totals = counts.groupBy("cell").agg(F.sum("n").alias("n"))
        top_counts = totals.orderBy(F.desc("n"), "cell").limit(self.counters + 2)
        cells = F.collect_list(F.when(F.col("cell").isNotNull(), F.struct("n", "cell")))
        ranked = top_counts.agg(
            F.coalesce(F.max("n"), F.lit(0)).alias("n_total"),
            F.sort_array(cells, asc=False).alias("cells"),
        )
        threshold = F.coalesce(F.get("cells", self.counters)["n"], F.lit(0))
        retained = F.filter("cells", lambda counter: counter["n"] > threshold)
        decremented = F.transform(
            retained, lambda counter: counter.withField("n", counter["n"] - threshold)
        )
        self.summary.replace(ranked.withColumn("cells", decremented), batch_id=batch_id)

    def result(self, min_share: float = 0.002) -> DataFrame:
        """Return every cell with at least ``min_share`` of the records. May include false positives."""
        cell_y, cell_x = geo.unpack_cell(F.col("cell"))
        counters = self.summary.read().select("n_total", F.inline("cells"))
        return counters.filter(
            F.col("n") >= F.col("n_total") * (min_share - 1 / (self.counters + 1))
        ).select(
            cell_y.alias("cell_y"),
            cell_x.alias("cell_x"),
            F.col("n").alias("est_records"),
            "n_total",
        )
