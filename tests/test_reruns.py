"""Tests that jobs with persisted output return the same rows when interrupted between deliveries and rerun."""

import inspect
from contextvars import ContextVar
from functools import partial

import pytest

from steerline.cli import discover_jobs
from steerline.jobs import cross_checks
from steerline.sources.inbox import Inbox
from tests.support import assert_matches_sql, assert_rows, run_in_parallel, table

JOBS = {
    name: job
    for name, job in discover_jobs().items()
    if "out" in inspect.signature(job).parameters
    and not job.__module__.endswith(".models")
}
JOBS["line_filter_step"] = partial(
    JOBS["line_filter_step"], files_per_batch=4, interval="20 milliseconds"
)

_DELIVERIES_LEFT: ContextVar[int] = ContextVar("deliveries_left", default=-1)


class SimulatedInterruption(Exception):
    """Raised to interrupt a job before a delivery."""


def _count_delivery() -> None:
    _DELIVERIES_LEFT.set(_DELIVERIES_LEFT.get() - 1)
    if _DELIVERIES_LEFT.get() == -1:
        raise SimulatedInterruption


@pytest.fixture(scope="module")
def outcomes(request, spark, awkward_archive, tmp_path_factory):
    deliver = Inbox.deliver
    deliver_in_turn = Inbox.deliver_in_turn

    def deliver_or_interrupt(inbox, rows):
        _count_delivery()
        deliver(inbox, rows)

    def deliver_in_turn_or_interrupt(inbox, rows, turn):
        for delivery_number in deliver_in_turn(inbox, rows, turn):
            _count_delivery()
            yield delivery_number

    def check_rerun(name: str, out: str) -> None:
        job = partial(JOBS[name], spark, awkward_archive, out=out)
        _DELIVERIES_LEFT.set(1)
        try:
            job()
        except SimulatedInterruption:
            job()
        _DELIVERIES_LEFT.set(-1)
        if name in cross_checks.names():
            assert_matches_sql(job(), awkward_archive, cross_checks.load_job_sql(name))
        else:
            expected_df = JOBS[name](spark, awkward_archive)
            assert_rows(job().drop("duration_ms"), expected_df.drop("duration_ms"))

    selected = (
        item
        for item in request.session.items
        if item.originalname == "test_a_stop_and_a_rerun_change_nothing"
    )
    names = [item.callspec.params["name"] for item in selected]
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Inbox, "deliver", deliver_or_interrupt)
        patch.setattr(Inbox, "deliver_in_turn", deliver_in_turn_or_interrupt)
        return run_in_parallel(
            {
                name: partial(check_rerun, name, str(tmp_path_factory.mktemp(name)))
                for name in names
            }
        )


@pytest.mark.parametrize("name", JOBS)
def test_a_stop_and_a_rerun_change_nothing(outcomes, name):
    outcomes[name].result()


def test_redelivering_table_appends_only_new_rows(spark, tmp_path):
    for rows in ([(1, "a"), (2, "a")], [(1, "a"), (2, "a"), (3, "a")]):
        inbox = Inbox(spark, str(tmp_path), "id int, value string")
        inbox.deliver(table(spark, inbox.schema, rows))
    assert_rows(inbox.read(), rows)
