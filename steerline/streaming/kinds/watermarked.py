"""A watermarked step: time windows that are finalized once, and stream-stream joins that evict expired state."""

import re
from dataclasses import replace
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from steerline.functions.columns import quoted
from steerline.plans.steps import Watermark
from steerline.streaming import state
from steerline.streaming.job import FileSink
from steerline.streaming.kinds.base import (
    StepSignature,
    StepKind,
    Views,
    pack_tagged_union,
    unpack_tagged_union,
)

_RESULT = "_result"
DUE = "_due_at"
BATCH = "_batch"


def late_rows(sink: FileSink, view: str, schema: StructType) -> DataFrame:
    """Return the late rows of one input view for the step that writes to ``sink``."""
    row_schema = StructType(list(schema)).add(DUE, "timestamp")
    late_df = FileSink(sink.spark, f"{sink.root}/late").read(
        StructType().add(view, row_schema).add(BATCH, "long")
    )
    return unpack_tagged_union(late_df, view, BATCH)


class WatermarkedStep(StepKind):
    """Keeps open windows or buffered rows in Spark's state store, which evicts them as the watermark advances.

    Spark drops late rows silently and counts them only after partial aggregation. To capture them, the inputs also
    bypass the SQL with a due time on each row, and rows that missed it are written to a side output.
    """

    def output_schema(self, views: Views) -> StructType:
        return self.bind(views).schema

    def _window_call(self, watermark: Watermark) -> str | None:
        """Return the SQL's time window expression on the watermark column, if any."""
        pattern = rf"\b((?:session_)?window)\s*\(\s*(?:\w+\.)?`?{re.escape(watermark.column)}`?\s*(,[^()]*)\)"
        match = re.search(pattern, self.step.uncommented(), re.IGNORECASE)
        return match and f"{match[1]}({quoted(watermark.column)}{match[2]})"

    def _with_due_time(self, views: Views, watermark: Watermark) -> DataFrame:
        view = watermark.view or self.bind.view
        if not (window_expr := self._window_call(watermark)):
            return views[view].withColumn(DUE, F.col(quoted(watermark.column)))
        bind_without_watermarks = replace(
            self.bind, step=replace(self.step, watermarks=())
        )
        return bind_without_watermarks(
            views, f"SELECT *, {window_expr}.end AS {DUE} FROM {view}"
        )

    def _windows(self) -> str:
        """Describe the window bounds around the epoch, so equivalent duration strings compare equal."""
        descriptions = []
        params = {**self.step.params, **self.bind.values}
        for watermark in self.step.watermarks:
            if window_expr := self._window_call(watermark):
                epoch_sql = f"SELECT timestamp_seconds(0) AS {quoted(watermark.column)}"
                windows = self.spark.sql(
                    f"SELECT {window_expr} AS around FROM ({epoch_sql})", args=params
                )
                bounds = windows.select(
                    F.unix_millis("around.start"), F.unix_millis("around.end")
                ).collect()
                descriptions += [
                    f"{start / 1000:g} to {end / 1000:g} s"
                    for start, end in sorted(bounds)
                ]
        return ", ".join(descriptions)

    def _stream(self, views: Views) -> DataFrame:
        result = self.bind(views)
        inputs = {
            wm.view or self.bind.view: self._with_due_time(views, wm)
            for wm in self.step.watermarks
        }
        return pack_tagged_union({_RESULT: result} | inputs)

    def rehearse(self, views: Views) -> StepSignature:
        schema = self.output_schema(views)
        self._check_format(schema)
        query = FileSink(self.spark, self.sink.root).start(
            self._stream(views), interval=None
        )
        time_columns = ", ".join(
            f"{wm.view or self.bind.view}.{wm.column}" for wm in self.step.watermarks
        )
        return replace(
            self._footprint(query, schema, f"watermarks on {time_columns}"),
            windows=self._windows(),
        )

    def start(self, views: Views, signature: StepSignature) -> StreamingQuery:
        late_sink = FileSink(self.spark, f"{self.sink.root}/late")

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            cutoff = F.timestamp_millis(
                F.lit(
                    state.get_late_event_watermark_ms(
                        self.spark, self.sink.checkpoint, batch_id
                    )
                )
            )
            is_late = reduce(
                or_,
                (
                    F.col(view)[DUE] <= cutoff
                    for view in batch.columns
                    if view != _RESULT
                ),
            )
            output_df = batch.filter(
                F.col(_RESULT).isNotNull() | (is_late & F.lit(signature.keeps_state))
            ).persist()
            try:
                # Force evaluation to commit the state, even if an earlier attempt already wrote this batch's rows.
                output_df.count()
                late_df = output_df.filter(F.col(_RESULT).isNull()).drop(_RESULT)
                late_sink.append(
                    late_df.withColumn(BATCH, F.lit(batch_id).cast("bigint")), batch_id
                )
                self._emit(unpack_tagged_union(output_df, _RESULT), batch_id)
            finally:
                output_df.unpersist()

        return self._each_batch(self._stream(views), process_batch)
