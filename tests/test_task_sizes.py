"""Tests for task sizing and shuffle volume in the heavier jobs. All records are synthetic."""

import re

from pyspark.sql import functions as F
from steerline.models.shapes import infer_route_shapes
from steerline.streaming import runs
from tests.support import create_archive_df, assert_rows, written_plans


def test_sessionization_partition_count_scales_with_input_size(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(runs, "_TASK_ROWS", 10)
    num_tasks = spark.sparkContext.defaultParallelism + 1
    captured_at = F.timestamp_seconds(F.expr("id div 4") * 200).alias("captured_at")
    positions_df = spark.range(10 * num_tasks).select(
        (F.col("id") % 2).cast("string").alias("codigo"), captured_at
    )
    job = runs.VehicleSessions(spark, str(tmp_path))
    with written_plans(spark) as plans:
        job.absorb(positions_df.withColumn("linha", F.lit("61")), 0)
    for last_key in ("linha", "_block"):
        assert re.search(
            rf"{last_key}#\w+, {num_tasks}\), REPARTITION_BY_NUM", "".join(plans)
        )
    assert_rows(
        job.result().select("codigo", "n_records", "state"),
        [(code, 5 * num_tasks, "open") for code in "01"],
    )


def test_shape_inference_does_not_shuffle_or_write_line_and_direction_columns(spark):
    with written_plans(spark) as plans:
        infer_route_shapes(create_archive_df(spark, "bus_positions", []), passes=0)
    assert plans and not re.search(
        r"\) (Exchange|WriteFiles)\nInput .*\b(linha|sentido)#", "".join(plans)
    )
