"""Tests that stateful and schema-inferring chains handle an empty archive."""

from functools import partial

import pytest

from steerline.cli import discover_jobs
from steerline.sources.archive import SCHEMAS
from tests.support import create_archive_df, run_in_parallel

JOBS = {
    name: job
    for name, job in discover_jobs().items()
    if job.__module__.endswith(".step_kinds")
    or name in ("csv_handoff_workflow", "live_positions", "steer_line")
}


@pytest.fixture(scope="module")
def counts(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty"))
    for name in SCHEMAS:
        create_archive_df(spark, name, []).write.parquet(f"{folder}/{name}.parquet")
    return run_in_parallel(
        {
            name: partial(lambda job: job(spark, folder).count(), job)
            for name, job in JOBS.items()
        }
    )


@pytest.mark.parametrize("name", JOBS)
def test_job_returns_no_rows_for_empty_archive(counts, name):
    assert counts[name].result() == 0
