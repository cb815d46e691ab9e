"""Steps that emit a changelog whose net result always equals the batch query over all input so far."""

import re
from contextlib import suppress
from dataclasses import replace

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from steerline.functions.columns import quoted
from steerline.streaming import state
from steerline.streaming.changes import (
    BATCH,
    CHANGE,
    KEY,
    ChangelogTable,
    expand_inserts,
    as_changelog,
    changelog_schema,
    consolidate_changes,
)
from steerline.streaming.kinds.base import (
    StepSignature,
    StepKind,
    Views,
    pack_tagged_union,
    unpack_tagged_union,
)
from steerline.streaming.kinds.separation import is_key_separable, build_synthetic_views

ROW_BY_ROW = "changes row by row"

_RUNNING_TOTALS = "running totals"
_RECOMPUTING = "recomputing"
_NON_FILTERING_PLAN_NODE = re.compile(
    r"\W*(\d+\) )?(WriteToDataSourceV2|Project|\w*Aggregate|Sort)\b"
)


def _drop_changelog_columns(views: Views) -> dict[str, DataFrame]:
    return {view: df.drop(CHANGE, BATCH) for view, df in views.items()}


class _ChangelogStep(StepKind):
    def output_schema(self, views: Views) -> StructType:
        return changelog_schema(
            self.bind(
                build_synthetic_views(_drop_changelog_columns(self._read(views)))
            ).schema
        )

    def _try(self, stream_df: DataFrame, output_mode: str) -> StreamingQuery:
        writer = (
            stream_df.writeStream.format("noop")
            .outputMode(output_mode)
            .trigger(availableNow=True)
        )
        return writer.option("checkpointLocation", self.sink.checkpoint).start()


class RowwiseStep(_ChangelogStep):
    """Applies stateless filters and projections to a changelog, processing inserts and retractions separately.

    A retraction must produce the same row as the original insert. The SQL therefore cannot use ``:generation`` or
    ``:run_no``, must be deterministic, and can only be changed by a replay.
    """

    def _stream(self, views: Views) -> DataFrame:
        def transform_changes(sign: int) -> DataFrame:
            input_views = {
                view: expand_inserts(as_changelog(df, sign))
                for view, df in self._read(views).items()
            }
            return as_changelog(replace(self.bind, values={})(input_views), sign)

        return transform_changes(1).union(transform_changes(-1))

    def rehearse(self, views: Views) -> StepSignature:
        schema = self.output_schema(views)
        self._check_format(schema)
        with suppress(AnalysisException):
            signature = self._footprint(
                self._try(self._stream(views), "append"), schema, ROW_BY_ROW
            )
            if not signature.keeps_state:
                return signature
        raise self._refusal(
            "it combines rows that can be withdrawn, so it must declare a key"
        )

    def start(self, views: Views, signature: StepSignature) -> StreamingQuery:
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            self._emit(
                consolidate_changes(batch_df).withColumn(
                    BATCH, F.lit(batch_id).cast("bigint")
                ),
                batch_id,
            )

        return self._each_batch(self._stream(views), process_batch)


class KeyedStep(_ChangelogStep):
    """Maintains the result incrementally: each batch emits the diff between new and old rows for the affected keys.

    A plain ``GROUP BY`` on the key over append-only input runs in Spark's update mode, with one state row per group.
    Running aggregates cannot retract a maximum or evaluate ``HAVING`` or ``EXCEPT``. For all other SQL, the state is
    therefore the distinct input rows with their counts, and the SQL is rerun for the affected keys. In that case
    every input must contain the key columns, and no result may depend on rows of another key.

    Swapping the SQL does not backfill: a key is updated with the new SQL the next time a batch affects it.
    """

    def _keyed(self, df: DataFrame) -> DataFrame:
        """Add the key as a struct column for null-safe comparison. The constant field supports an empty key."""
        return df.withColumn(
            KEY, F.struct(F.lit(True).alias(KEY), *map(quoted, self.step.key))
        )

    def _method(self, name: str) -> str:
        return f"{name} by ({', '.join(self.step.key)})"

    def _as_running_totals(
        self, views: Views, schema: StructType
    ) -> StepSignature | None:
        """Return the signature if the step can run as an update-mode aggregation, otherwise None.

        Update mode emits no retraction when a group is filtered out, so only projections may follow the aggregation.
        """
        if self.step.sets or any(CHANGE in df.columns for df in views.values()):
            return None
        try:
            query = self._try(self.bind(views), "update")
        except AnalysisException:
            return None
        signature = self._footprint(query, schema, self._method(_RUNNING_TOTALS))
        if [
            operator.operatorName for operator in query.lastProgress.stateOperators
        ] != ["stateStoreSave"]:
            return None
        _, *post_agg_nodes, _ = (
            query._jsq.explainInternal(False).partition("StateStoreSave")[0].split("\n")
        )
        is_grouped_by_key = len(
            state.get_grouping_columns(self.spark, self.sink.checkpoint)
        ) == len(self.step.key)
        return (
            signature
            if is_grouped_by_key
            and all(map(_NON_FILTERING_PLAN_NODE.match, post_agg_nodes))
            else None
        )

    def rehearse(self, views: Views) -> StepSignature:
        views, schema, key_cols = (
            self._read(views),
            self.output_schema(views),
            self.step.key,
        )
        self._check_format(schema)
        if missing_cols := set(key_cols) - set(schema.names):
            raise self._refusal(
                f"it does not return its key column {missing_cols.pop()}"
            )
        if signature := self._as_running_totals(views, schema):
            return signature
        for view, df in views.items():
            if any(
                (name, schema[name].dataType.simpleString()) not in df.dtypes
                for name in key_cols
            ):
                raise self._refusal(
                    f"{view} does not have its key columns, with the types that it returns them in"
                )
        if not is_key_separable(
            self.bind, self.bind, _drop_changelog_columns(views), key_cols
        ):
            raise self._refusal(
                "the rows of one key depend on those of others; declare a coarser or an empty key"
            )
        return StepSignature(schema, list(views), False, self._method(_RECOMPUTING))

    def _table(self, name: str) -> ChangelogTable:
        return ChangelogTable(
            self.spark, f"{self.sink.root}/{name}", self.deployment.buckets
        )

    def start(self, views: Views, signature: StepSignature) -> StreamingQuery:
        views, input_table, result_table = (
            self._read(views),
            self._table("inputs"),
            self._table("results"),
        )

        def emit_changes(
            result_df: DataFrame,
            affected_df: DataFrame,
            buckets: list[int],
            batch_id: int,
        ) -> None:
            changes_df = as_changelog(self._keyed(result_df))
            previous_df = result_table.with_keys_of(affected_df, buckets)
            if previous_df is not None:
                changes_df = changes_df.unionByName(as_changelog(previous_df, -1))
            self._emit(result_table.add(changes_df, batch_id).drop(KEY), batch_id)

        def apply_aggregate_updates(batch_df: DataFrame, batch_id: int) -> None:
            updates_df = self._land(batch_df)
            emit_changes(
                updates_df,
                self._keyed(updates_df),
                result_table.buckets_of(self._keyed(updates_df)),
                batch_id,
            )

        def recompute_affected_keys(batch_df: DataFrame, batch_id: int) -> None:
            affected_df = input_table.add(batch_df, batch_id)
            buckets = input_table.buckets_of(affected_df)
            consolidated_df = self._land(
                consolidate_changes(input_table.with_keys_of(affected_df, buckets))
            )
            input_df = (
                consolidated_df.filter(F.col(CHANGE) > 0)
                if self.step.sets
                else expand_inserts(consolidated_df)
            )
            result_df = self.bind(
                {view: unpack_tagged_union(input_df, view) for view in views}
            )
            emit_changes(
                result_df if buckets else result_df.limit(0),
                affected_df,
                buckets,
                batch_id,
            )

        if signature.method.startswith(_RUNNING_TOTALS):
            return self._each_batch(self.bind(views), apply_aggregate_updates, "update")
        changelogs = {view: self._keyed(as_changelog(df)) for view, df in views.items()}
        return self._each_batch(
            pack_tagged_union(changelogs, KEY, CHANGE), recompute_affected_keys
        )
