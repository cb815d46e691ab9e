"""A persistent log of input and output row counts for each step and micro-batch."""

import json
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener

from steerline.storage.folders import Location

ROWS_IN, ROWS_OUT = "rows_in", "rows_out"

_SCHEMA = """
    step_no int, generation int, batch_no bigint, rows_in bigint, rows_out bigint, duration_ms bigint, last_us bigint
"""


def counted(df: DataFrame, name: str) -> DataFrame:
    """Attach an observed row count. Spark's own input count omits rows removed by predicate pushdown."""
    has_capture_time = ("captured_at", "timestamp") in df.dtypes
    captured_us = (
        F.unix_micros("captured_at") if has_capture_time else F.lit(None).cast("bigint")
    )
    return df.observe(
        name, F.count("*").alias("n"), F.max(captured_us).alias("last_us")
    )


class ProgressLog(StreamingQueryListener):
    """Writes one small JSON file per step and micro-batch."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._folder = Location(spark, path).make_folder()
        self._steps: dict[str, dict] = {}
        self._given_out: dict[tuple[str, int], int] = {}
        self._listening = False

    def listen(self) -> None:
        """Register this listener with the session to receive progress events."""
        self.spark.streams.addListener(self)
        self._listening = True

    def stop_listening(self) -> None:
        """Remove this listener from the session, if registered."""
        if self._listening:
            self.spark.streams.removeListener(self)
            self._listening = False

    def expect(self, query_name: str, step_no: int, generation: int) -> None:
        """Register a query name so that its batches are logged."""
        self._steps[query_name] = {"step_no": step_no, "generation": generation}

    def note_output(self, query_name: str, batch_id: int, row_count: int) -> None:
        """Set the output row count for a batch whose result is computed outside its streaming plan."""
        self._given_out[query_name, batch_id] = row_count

    def catch_up(self, query: StreamingQuery) -> None:
        """Log a query's recent batches immediately, since listener events arrive asynchronously."""
        for progress in query.recentProgress:
            self._record(progress)

    def read(self) -> DataFrame:
        """Return all progress records from the current and previous runs."""
        records = self.spark.read.schema(_SCHEMA).json(self._folder.path)
        return records.withColumn("captured_at", F.timestamp_micros("last_us")).drop(
            "last_us"
        )

    def _record(self, progress) -> None:
        step = self._steps.get(progress.name)
        if step is None or "addBatch" not in progress.durationMs:
            return
        log_file = (
            self._folder
            / f"step{step['step_no']}-g{step['generation']}-batch{progress.batchId}.json"
        )
        metrics = progress.observedMetrics
        counts = {
            name: int(metrics[name]["n"]) if name in metrics else 0
            for name in (ROWS_IN, ROWS_OUT)
        }
        counts[ROWS_OUT] = self._given_out.get(
            (progress.name, progress.batchId), counts[ROWS_OUT]
        )
        record = {
            **step,
            **counts,
            "batch_no": progress.batchId,
            "duration_ms": progress.batchDuration,
        }
        if ROWS_IN in metrics and metrics[ROWS_IN]["last_us"] is not None:
            record["last_us"] = int(metrics[ROWS_IN]["last_us"])
        if not log_file.exists():
            with suppress(FileExistsError):
                log_file.publish_text(json.dumps(record))
        self._given_out.pop((progress.name, progress.batchId), None)

    def onQueryProgress(self, event) -> None:
        self._record(event.progress)

    def onQueryStarted(self, event) -> None:
        """Nothing to record."""

    def onQueryTerminated(self, event) -> None:
        """Nothing to record."""
