"""Physical plan checks for scalability: predicate pushdown, column pruning and no single-partition stages."""

import re
from functools import partial

import pytest

from steerline.cli import discover_jobs
from steerline.jobs.common import read_positions
from steerline.plans.steps import projection_step, keep_line, run_chain
from tests.support import run_in_parallel, get_physical_plan, written_plans

ROW_WISE_JOBS = [
    "epoch_to_timestamp",
    "filter_line",
    "popup_label",
    "project_positions",
    "record_to_csv",
    "result_scan",
]
JOIN_AND_WINDOW_JOBS = [
    "bus_bunching",
    "feed_health_hourly",
    "feed_outages",
    "gps_jumps",
    "map_playback",
    "nearest_buses",
    "off_route_records",
    "peak_fleet",
    "preview_sample",
    "snapshot_changes",
    "station_headways",
    "steering_wait",
    "track_resample",
    "vehicle_daily_distance",
]


@pytest.fixture(scope="module")
def plans(spark, awkward_archive):
    """Build each job's physical plan with automatic broadcast joins disabled."""
    session = spark.newSession()
    jobs = discover_jobs()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")

    def build_plan(name: str) -> str:
        return get_physical_plan(jobs[name](session, awkward_archive))

    return run_in_parallel(
        {
            name: partial(build_plan, name)
            for name in ROW_WISE_JOBS + JOIN_AND_WINDOW_JOBS
        }
    )


def test_fused_chain_pushes_down_line_filter_and_prunes_columns(spark, awkward_archive):
    plan = get_physical_plan(
        run_chain(
            read_positions(spark, awkward_archive), [keep_line("61"), projection_step()]
        )
    )
    assert "EqualTo(linha,61)" in plan
    assert "datahora" not in re.search("ReadSchema: .*", plan).group()


@pytest.mark.parametrize("name", ROW_WISE_JOBS)
def test_row_wise_jobs_avoid_shuffles_and_python_udfs(plans, name):
    assert not re.search("Exchange|Python|Pandas", plans[name].result())


@pytest.mark.parametrize("name", JOIN_AND_WINDOW_JOBS)
def test_jobs_avoid_cross_joins_forced_broadcasts_single_partitions_and_python_udfs(
    plans, name
):
    assert not re.search(
        "Cartesian|NestedLoop|Broadcast|SinglePartition|Python|Pandas",
        plans[name].result(),
    )


def test_validation_writes_without_sort_or_shuffle(spark, awkward_archive):
    with written_plans(spark) as captured_plans:
        discover_jobs()["position_validation"](spark, awkward_archive)
    assert captured_plans and not re.search("Sort|Exchange", "".join(captured_plans))
