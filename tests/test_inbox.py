"""Tests for replaying a table through an inbox."""

from pyspark.sql import functions as F

from steerline.sources.inbox import Inbox


def test_deliver_in_turn_splits_large_batch_across_tasks(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "16k")
    df = session.range(40_000, numPartitions=1)
    inbox = Inbox(session, str(tmp_path), df.schema)
    row_counts = [
        (batch, inbox.read().count())
        for batch in inbox.deliver_in_turn(df, (F.col("id") >= 10).cast("int"))
    ]
    assert row_counts == [(0, 10), (1, 40_000)]
    assert (
        inbox.read().groupBy(F.input_file_name()).count().agg(F.max("count")).first()[0]
        < 20_000
    )
