"""Replay an archived table as a stream to rebuild or backtest the state of a live job."""

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from steerline.sources.admission import file_stream_options
from steerline.storage.folders import Location, OwnedFolder

# Spark cannot split a single shuffle block, so each round's rows are salted into this many buckets.
_PARTITIONS_PER_ROUND = 32


class Inbox:
    """A landing folder that stores rows unchanged and serves as a streaming file source.

    Each delivery is published atomically with a single rename. Rows already in the folder when it was opened
    are skipped, so a replay delivers each row exactly once even if it is rerun, resumed after a crash, or run
    on a table that has since grown. ``key`` identifies a row and defaults to the first column.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        key: Sequence[str] = (),
    ):
        self.spark = spark
        self.schema = schema
        self._folder = Location(spark, f"{path}/delivered").make_folder()
        self._drafts = Location(spark, f"{path}/drafts")
        self._key = list(key)
        self._earlier = self.read() if self._folder.names() else None

    def _new(self, df: DataFrame) -> DataFrame | None:
        """Return the undelivered rows, or None if a previous run delivered them all."""
        if self._earlier is None:
            return df
        new_df = df.join(
            self._earlier, self._key or df.columns[:1], "left_anti"
        ).select(*df.columns)
        return None if new_df.isEmpty() else new_df

    def deliver(self, df: DataFrame) -> None:
        """Append the undelivered rows as new files."""
        if (new_df := self._new(df)) is not None:
            staging = OwnedFolder(self._drafts)
            new_df.write.mode("append").parquet(staging.path)
            staging.publish_as(self._folder / staging.id)

    def deliver_in_turn(self, df: DataFrame, round_col: Column) -> Iterator[int]:
        """Stage rows partitioned by ``round_col``, then publish one round per iteration and yield its number.

        Each write task sorts its rows by round. Rebalancing bounds the data per task, however dense the input partitions.
        """
        if (new_df := self._new(df)) is not None:
            staging = OwnedFolder(self._drafts)
            salt = F.pmod(
                F.xxhash64(*(self._key or df.columns[:1])), F.lit(_PARTITIONS_PER_ROUND)
            )
            balanced_df = (
                new_df.withColumns({"turn": round_col, "_share": salt})
                .hint("rebalance", "turn", "_share")
                .drop("_share")
            )
            balanced_df.write.mode("append").partitionBy("turn").parquet(staging.path)
            for round_id in sorted(
                int(name.removeprefix("turn="))
                for name in staging.names()
                if name.startswith("turn=")
            ):
                (staging / f"turn={round_id}").publish_as(
                    self._folder / f"{staging.id}-{round_id}"
                )
                yield round_id

    def read(self) -> DataFrame:
        """Read all rows delivered so far."""
        return self._load(self.spark.read)

    def stream(self, files_per_batch: int | None = None) -> DataFrame:
        """Read existing and future deliveries as a stream."""
        return self._load(
            self.spark.readStream.options(**file_stream_options(files_per_batch))
        )

    def _load(self, reader) -> DataFrame:
        return (
            reader.schema(self.schema)
            .option("recursiveFileLookup", "true")
            .parquet(self._folder.path)
        )


def compute_split_points(
    df: DataFrame, arrival_col: str, num_splits: int
) -> list[Column]:
    """Return the split points that divide a numeric or timestamp column into equal-width ranges."""
    is_timestamp = df.schema[arrival_col].dataType.typeName() == "timestamp"
    numeric_col = F.unix_micros(arrival_col) if is_timestamp else F.col(arrival_col)
    low, high = (
        bound or 0 for bound in df.agg(F.min(numeric_col), F.max(numeric_col)).first()
    )
    split_points = [
        F.lit(low + (high - low + 1) * index // num_splits)
        for index in range(1, num_splits)
    ]
    return (
        [F.timestamp_micros(point) for point in split_points]
        if is_timestamp
        else split_points
    )


def split_at(
    df: DataFrame, arrival_col: str, split_points: list[Column]
) -> list[DataFrame]:
    """Split rows into consecutive ranges of a non-null column; each split point is an inclusive lower bound."""
    splits = []
    for point in split_points:
        splits.append(df.filter(F.col(arrival_col) < point))
        df = df.filter(F.col(arrival_col) >= point)
    return [*splits, df]


def split_by_arrival(
    df: DataFrame, arrival_col: str, num_splits: int = 2
) -> list[DataFrame]:
    """Split rows into ``num_splits`` consecutive ranges in arrival order."""
    return split_at(df, arrival_col, compute_split_points(df, arrival_col, num_splits))
