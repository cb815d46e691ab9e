"""A step that applies batch SQL to each complete snapshot, supporting ranking, sorting, limits and subtotals."""

from contextlib import suppress

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from steerline.functions.columns import quoted
from steerline.plans.steps import StepValidationError
from steerline.storage.folders import materialize
from steerline.storage.tables import VersionedTable
from steerline.streaming.kinds.base import StepSignature, StepKind, Views
from steerline.streaming.kinds.separation import is_key_separable, build_synthetic_views

# Spark does not support these keywords in a correlated subquery.
_UNCORRELATABLE_KEYWORDS = {"rollup", "cube", "grouping", "table"}


class SnapshotStep(StepKind):
    """Buffers rows until their snapshot is complete, then processes all complete snapshots in one batch query.

    The SQL is written against a single snapshot. It runs as a lateral subquery, which Spark rewrites to group,
    partition and limit by snapshot, and the snapshot key is added to the result. SQL that Spark cannot correlate,
    such as ``ROLLUP`` or a ``TABLE`` argument, must group and partition by that key explicitly.
    """

    def _alone(self, views: Views) -> DataFrame:
        """Run the SQL on a single snapshot, adding the snapshot key if the result lacks it."""
        result = self.bind(views)
        key = self.step.snapshots.key
        key_value = views[self.bind.view].agg(F.max(quoted(key))).scalar()
        return (
            result
            if key in result.columns
            else result.select(key_value.alias(key), "*")
        )

    def _correlated(self, views: Views) -> DataFrame:
        key = self.step.snapshots.key
        input_view = self.bind.view
        result = self.bind(
            {f"_all_of_{input_view}": views[input_view]},
            f"""
            SELECT _snapshot, _result.*
            FROM (SELECT DISTINCT {quoted(key)} AS _snapshot FROM _all_of_{input_view}), LATERAL (
                WITH {input_view} AS (SELECT * FROM _all_of_{input_view} WHERE {quoted(key)} <=> _snapshot)
                SELECT * FROM ({self.step.uncommented().strip().rstrip(";")})
            ) AS _result
            """,
        )
        return (
            result.drop("_snapshot")
            if key in result.columns
            else result.withColumnRenamed("_snapshot", key)
        )

    def _input(self, views: Views) -> Views:
        """Validate the step's input and drop the snapshot size column, which would be wrong for the output."""
        snapshots = self.step.snapshots
        input_view = self.bind.view
        if list(self._read(views)) != [input_view]:
            raise self._refusal(
                f"a step over snapshots reads no other stream than {input_view}"
            )
        if missing := {snapshots.key, snapshots.size} - {
            None,
            *views[input_view].columns,
        }:
            raise self._refusal(f"its input has no column {missing.pop()}")
        return {
            input_view: (
                views[input_view].drop(snapshots.size)
                if snapshots.size
                else views[input_view]
            )
        }

    def _is_correlated(self, views: Views) -> bool:
        """Return True if a correlated subquery isolates the snapshots, or False if the SQL itself does."""
        key = self.step.snapshots.key
        views = build_synthetic_views(self._input(views))
        returns_key = key in self.bind(views).columns
        if not (returns_key and self.step.names() & _UNCORRELATABLE_KEYWORDS):
            with suppress(StepValidationError):
                self._correlated(views)
                if is_key_separable(self._correlated, self._alone, views, [key]):
                    return True
        if returns_key and is_key_separable(self.bind, self.bind, views, [key]):
            return False
        raise self._refusal(
            f"Spark cannot split this SQL by snapshot; group and partition by {key}, and return it"
        )

    def output_schema(self, views: Views) -> StructType:
        return self._alone(build_synthetic_views(self._input(views))).schema

    def rehearse(self, views: Views) -> StepSignature:
        schema = self.output_schema(views)
        snapshots = self.step.snapshots
        self._check_format(schema)
        method = f"snapshots by {snapshots.key}" + (
            f" of {snapshots.size} rows" if snapshots.size else ""
        )
        return StepSignature(
            schema,
            [self.bind.view],
            False,
            method,
            correlated=self._is_correlated(views),
        )

    def start(self, views: Views, signature: StepSignature) -> StreamingQuery:
        key = F.col(quoted(self.step.snapshots.key))
        size_column = self.step.snapshots.size
        run_query = self._correlated if signature.correlated else self.bind
        pending_table = VersionedTable(self.spark, f"{self.sink.root}/waiting")

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            self._emit(run_query({self.bind.view: self._land(batch)}), batch_id)

        def process_batch_with_buffering(batch: DataFrame, batch_id: int) -> None:
            if pending_table.has_batch(batch_id):
                return
            df = self._land(batch).union(pending_table.read_like(batch))
            counts = df.groupBy(key.alias("_snapshot")).agg(
                (F.max(quoted(size_column)) - F.count("*")).alias("_missing")
            )
            incomplete = materialize(counts.filter("_missing > 0"), "short")
            same_key = key.eqNullSafe(F.col("_snapshot"))
            self._emit(
                run_query(
                    {
                        self.bind.view: df.join(incomplete, same_key, "left_anti").drop(
                            size_column
                        )
                    }
                ),
                batch_id,
            )
            pending_table.replace(
                df.join(incomplete, same_key, "left_semi"), batch_id=batch_id
            )

        return self._each_batch(
            views[self.bind.view],
            process_batch_with_buffering if size_column else process_batch,
        )
