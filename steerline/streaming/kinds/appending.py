"""The default step kind, for any query that Spark can run in append mode."""

from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from steerline.streaming.kinds.base import StepSignature, StepKind, Views
from steerline.streaming.progress import ROWS_OUT, counted


class AppendingStep(StepKind):
    """Runs the SQL directly as a streaming query and appends its output to a file sink."""

    def output_schema(self, views: Views) -> StructType:
        return self.bind(views).schema

    def rehearse(self, views: Views) -> StepSignature:
        output_df = self.bind(views)
        return self._footprint(
            self.sink.start(output_df, interval=None), output_df.schema, "appending"
        )

    def start(self, views: Views, signature: StepSignature) -> StreamingQuery:
        output_df = self.bind(views)
        deployment = self.deployment
        output_df = counted(output_df, ROWS_OUT) if deployment.progress else output_df
        return self.sink.start(
            output_df, deployment.interval, deployment.name, deployment.single_file
        )
