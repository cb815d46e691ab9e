"""A chain of SQL steps whose old output can be expired while the stream keeps running."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from steerline.functions.clock import start_of_day
from steerline.plans.steps import VIEW_PREFIX, Step, apply_step, as_steps
from steerline.storage.folders import CommitLog, Location
from steerline.storage.tables import VersionedTable
from steerline.streaming.job import StreamJob

_BATCH_COLUMN = "batch_no"


class ExpiringChain(StreamJob):
    """Stores each step's output in a table partitioned by micro-batch, from which old rows can be expired.

    A file sink's log references its files forever, so its rows cannot be expired. Here each step reads the
    batches committed by the upstream step, and its own commit records its progress. Steps must operate row by
    row on their direct input and preserve ``captured_at``. ``through`` is the last step to run. If ``steps``
    is omitted, the steps last run at ``root`` are used.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        steps: Sequence[Step | str] | None = None,
        through: int | None = None,
    ):
        super().__init__(spark, root)
        definitions = CommitLog(Location(spark, f"{root}/expiring-steps"))
        saved = [
            Step.from_json(step)
            for step in (definitions.latest() or {"steps": []})["steps"]
        ]
        if steps is None and not saved:
            raise FileNotFoundError(f"no chain that can forget has been run at {root}")
        self.steps = saved if steps is None else as_steps(steps)
        if self.steps != saved:
            definitions.commit({"steps": [step.to_json() for step in self.steps]})
        self.through = through or len(self.steps)
        self._tables = {
            step_no: VersionedTable(
                spark, f"{root}/step-{step_no}", [_BATCH_COLUMN], rebalance=False
            )
            for step_no in range(1, len(self.steps) + 1)
        }
        self._retirements = CommitLog(Location(spark, f"{root}/retirements"))

    def batches(self, step_no: int) -> int:
        """Return the number of batches a step has processed."""
        return self._tables[step_no].last_batch() + 1

    def _apply(self, step_no: int, rows: DataFrame, batch_id: int) -> None:
        placeholders = [self.spark.range(0)] * (step_no - 1)
        output = apply_step([*placeholders, rows], self.steps[step_no - 1])
        self._tables[step_no].append(
            output.withColumn(_BATCH_COLUMN, F.lit(batch_id).cast("bigint")), batch_id
        )

    def _catch_up(self) -> None:
        for step_no in range(2, self.through + 1):
            for batch_id in range(self.batches(step_no), self.batches(step_no - 1)):
                self._apply(
                    step_no,
                    self._tables[step_no - 1].read([batch_id]).drop(_BATCH_COLUMN),
                    batch_id,
                )

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        # A stream runs in a cloned session, which inherits any temp view another chain had registered at startup.
        batch.sparkSession.catalog.dropTempView(f"{VIEW_PREFIX}1")
        self._apply(1, batch, batch_id)
        self._catch_up()

    def run(self, stream: DataFrame) -> None:
        """Process all available input, then catch up any lagging downstream steps."""
        super().run(stream)
        self._catch_up()

    def retire(
        self, cutoffs: Mapping[int, date], grace_s: float = 3600
    ) -> dict[int, int]:
        """Expire each step's rows captured before its UTC cutoff date and return the count per step.

        Rows the next step has not processed are retained. Each step is updated in one commit. Replaced files written
        by this process are deleted after ``grace_s``, by this or a later call; see :meth:`unreferenced` for the rest.
        """
        expired = {}
        for step_no, cutoff in cutoffs.items():
            table, is_old = self._tables[step_no], F.col("captured_at") < start_of_day(
                cutoff
            )
            num_processed = self.batches(min(step_no + 1, len(self.steps)))
            done = [
                batch for batch in map(int, table.partitions()) if batch < num_processed
            ]
            counts = (
                dict(
                    table.read(done)
                    .filter(is_old)
                    .groupBy(_BATCH_COLUMN)
                    .count()
                    .collect()
                )
                if done
                else {}
            )
            if counts:
                table.replace(
                    table.read(counts).filter(~F.coalesce(is_old, F.lit(False))), counts
                )
            table.free_replaced(grace_s)
            expired[step_no] = sum(counts.values())
        report = [
            {"step_no": step, "before": str(day), "rows": expired[step]}
            for step, day in cutoffs.items()
        ]
        self._retirements.latest()
        self._retirements.commit({"steps": report})
        return expired

    def retirements(self) -> list[dict]:
        """Return each step's cutoff and expired row count from the latest :meth:`retire` call."""
        return (self._retirements.latest() or {"steps": []})["steps"]

    def unreferenced(self) -> dict[str, int]:
        """Return the folders that no step references, with their sizes in bytes, for the owner to delete."""
        folders = (
            folder for table in self._tables.values() for folder in table.unreferenced()
        )
        return {folder: Location(self.spark, folder).size() for folder in folders}

    def output(self, step_no: int) -> DataFrame:
        """Return a step's retained output."""
        return self._tables[step_no].read().drop(_BATCH_COLUMN)

    def result(self) -> DataFrame:
        """Return the last step's retained output."""
        return self.output(len(self.steps))


def expire_output(
    spark: SparkSession, root: str, cutoffs: Mapping[int, date], grace_s: float = 3600
) -> tuple[dict[int, int], dict[str, int]]:
    """Expire old output of the chain at ``root``; return expired row counts per step and the unreferenced folders.

    Files written by other processes are never deleted, only removed from the tables and reported with their sizes.
    """
    chain = ExpiringChain(spark, root)
    return chain.retire(cutoffs, grace_s), chain.unreferenced()
