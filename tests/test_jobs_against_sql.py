"""Compare every job that has a SQL equivalent against DuckDB, on the sample and edge-case archives."""

from functools import partial

import pytest

from steerline.cli import discover_jobs
from steerline.jobs import cross_checks
from tests.support import assert_matches_sql, run_in_parallel


@pytest.fixture(scope="module", params=["sample", "awkward"])
def comparisons(request, spark, archives, awkward_archive):
    """Run the selected comparisons for one archive up front, in parallel."""
    folder = str(archives / "sf0.001") if request.param == "sample" else awkward_archive
    jobs = discover_jobs()

    def compare(name: str) -> None:
        assert_matches_sql(
            jobs[name](spark, folder), folder, cross_checks.load_job_sql(name)
        )

    selected_params = (
        item.callspec.params
        for item in request.session.items
        if item.originalname == "test_job_matches_its_sql"
    )
    job_names = [
        params["name"]
        for params in selected_params
        if params["comparisons"] == request.param
    ]
    return run_in_parallel({name: partial(compare, name) for name in job_names})


@pytest.mark.parametrize("name", cross_checks.names())
def test_job_matches_its_sql(comparisons, name):
    comparisons[name].result()
