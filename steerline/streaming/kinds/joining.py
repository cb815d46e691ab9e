"""A stream-stream interval join step that buffers only the rows that can still match."""

import re
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from steerline.plans.steps import Watermark
from steerline.storage.tables import VersionedTable
from steerline.streaming.job import FileSink
from steerline.streaming.kinds.base import (
    StepSignature,
    Views,
    pack_tagged_union,
    unpack_tagged_union,
)
from steerline.streaming.kinds.watermarked import BATCH, DUE, WatermarkedStep

# Initial watermark in microseconds, used until both inputs have produced a row.
_MIN_TIMESTAMP_MICROS = -(2**63)


def _join_buffer_table(sink: FileSink) -> VersionedTable:
    return VersionedTable(sink.spark, f"{sink.root}/waiting")


def waiting_rows(sink: FileSink, view: str) -> DataFrame:
    """Return one input's buffered rows that can still match in the join step writing to ``sink``."""
    return unpack_tagged_union(_join_buffer_table(sink).read(), view)


def _interval_to_microseconds(span: str) -> Column:
    """Convert an interval such as ``2 hours 1 second`` to microseconds, unaffected by DST transitions."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return (
        (epoch + F.lit(span).cast("interval") - epoch).cast("decimal(20, 6)")
        * 1_000_000
    ).cast("long")


class BoundedJoinStep(WatermarkedStep):
    """Joins each micro-batch with itself and with the buffered rows, using batch joins.

    Spark's native stream-stream join writes every row to the state store and evicts it a batch later, even though
    nearly all rows in a backlog have already expired. This step advances the watermark before writing the buffer.
    """

    @property
    def _marks(self) -> dict[str, Watermark]:
        return {
            watermark.view or self.bind.view: watermark
            for watermark in self.step.watermarks
        }

    def _spans(self) -> tuple[int, dict[str, int]]:
        """Return the maximum time gap between matching rows and each input's watermark delay, in microseconds."""
        params = {**self.step.params, **self.bind.values}
        join_interval = re.sub(
            r":(\w+)",
            lambda match: str(params.get(match[1], match[0])),
            self.step.within,
        )
        intervals = [
            join_interval,
            *(watermark.delay for watermark in self._marks.values()),
        ]
        max_gap, *delays = (
            self.spark.sql("SELECT 1")
            .select(*map(_interval_to_microseconds, intervals))
            .first()
        )
        if max_gap is None:
            raise self._refusal(f"{join_interval} is no span of time")
        return max(max_gap, 0), dict(zip(self._marks, delays))

    def rehearse(self, views: Views) -> StepSignature:
        schema = self.output_schema(views)
        self._check_format(schema)
        self._spans()
        query = FileSink(self.spark, self.sink.root).start(
            self.bind(views), interval=None
        )
        event_time_names = ", ".join(
            f"{view}.{watermark.column}" for view, watermark in self._marks.items()
        )
        signature = self._footprint(
            query, schema, f"a join within a span of {event_time_names}"
        )
        operators = [
            operator.operatorName for operator in query.lastProgress.stateOperators
        ]
        plan = query._jsq.explainInternal(False)
        is_inner = re.search(r"SymmetricHashJoin .*\], Inner,", plan) and not re.search(
            r"\bUnion\b", plan
        )
        has_two_inputs = len(self._marks) == 2 and sorted(signature.reads) == sorted(
            self._marks
        )
        if operators != ["symmetricHashJoin"] or not is_inner or not has_two_inputs:
            raise self._refusal(
                "only one inner join of two inputs, each with a watermark, can declare a span"
            )
        return replace(signature, reads=list(self._marks))

    def start(self, views: Views, signature: StepSignature) -> StreamingQuery:
        buffer_table = _join_buffer_table(self.sink)
        late_sink = FileSink(self.spark, f"{self.sink.root}/late")
        (max_gap, delays), (left_view, right_view) = self._spans(), self._marks
        time_cols = {
            view: F.col(view)[watermark.column]
            for view, watermark in self._marks.items()
        }
        event_time = F.unix_micros(F.coalesce(*time_cols.values()))

        def compute_watermark(df: DataFrame) -> int:
            """Derive the watermark from buffered rows, which always include the latest row of each input."""
            max_times = tuple(
                df.agg(
                    *(F.unix_micros(F.max(time_col)) for time_col in time_cols.values())
                ).first()
            )
            return (
                _MIN_TIMESTAMP_MICROS
                if None in max_times
                else min(
                    max_time - delays[view]
                    for view, max_time in zip(time_cols, max_times)
                )
            )

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            if buffer_table.has_batch(batch_id):
                return
            incoming_df = self._land(batch_df)
            buffered_df = buffer_table.read_like(batch_df)
            is_late = event_time <= compute_watermark(buffered_df)
            late_cols = (
                F.col(view).withField(DUE, time_col).alias(view)
                for view, time_col in time_cols.items()
            )
            late_sink.append(
                incoming_df.filter(is_late).select(
                    *late_cols, F.lit(batch_id).cast("bigint").alias(BATCH)
                ),
                batch_id,
            )

            new_df = incoming_df.filter(~is_late)
            combined_df = buffered_df.union(new_df)
            new_matches_df = self.bind(
                {
                    left_view: unpack_tagged_union(new_df, left_view),
                    right_view: unpack_tagged_union(combined_df, right_view),
                }
            )
            buffered_matches_df = self.bind(
                {
                    left_view: unpack_tagged_union(buffered_df, left_view),
                    right_view: unpack_tagged_union(new_df, right_view),
                }
            )
            self._emit(new_matches_df.union(buffered_matches_df), batch_id)
            buffer_table.replace(
                combined_df.filter(
                    event_time
                    >= max(
                        compute_watermark(combined_df) - max_gap, _MIN_TIMESTAMP_MICROS
                    )
                ),
                batch_id=batch_id,
            )

        return self._each_batch(
            pack_tagged_union({view: views[view] for view in time_cols}), process_batch
        )
