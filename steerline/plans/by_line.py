"""The archive partitioned by line and day, so that each line's history can be read independently."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from steerline.functions.clock import utc_day
from steerline.storage.tables import VersionedTable


def _folder_name(line: Column) -> Column:
    """Build a safe partition folder name. The raw line code would conflate null and empty, and may be very long."""
    prefix = F.substring(F.regexp_replace(line, "[^A-Za-z0-9]", ""), 1, 20)
    return F.coalesce(
        F.concat(prefix, F.lit("-"), F.hex(F.xxhash64(line))), F.lit("none")
    )


class LineArchive:
    """A table of unmodified records, partitioned by line and UTC capture day."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.table = VersionedTable(spark, path, ["line_folder", "day"])

    def write(self, positions: DataFrame) -> None:
        """Overwrite the stored records. Large partitions are written by multiple tasks."""
        self.table.replace(
            positions.withColumns(
                {
                    "line_folder": _folder_name(F.col("linha")),
                    "day": utc_day("captured_at"),
                }
            )
        )

    def read(self) -> DataFrame:
        """Read the records of all lines."""
        return self.table.read().drop("line_folder")

    def read_line(self, line: str | None) -> DataFrame:
        """Read one line's records without listing or scanning the partitions of other lines."""
        target_line = F.lit(line).cast("string")
        folder = self.spark.range(1).select(_folder_name(target_line)).first()[0]
        return (
            self.table.read([folder])
            .filter(F.col("linha").eqNullSafe(target_line))
            .drop("line_folder")
        )

    def summary(self) -> DataFrame:
        """Count the stored records and distinct vehicles per line and day."""
        return (
            self.read()
            .groupBy("linha", "day")
            .agg(
                F.count("*").alias("n_records"),
                F.count_distinct("codigo").alias("n_vehicles"),
                F.min("record_id").alias("first_record_id"),
                F.max("record_id").alias("last_record_id"),
            )
        )
