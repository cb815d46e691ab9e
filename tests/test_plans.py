"""Tests for batch SQL steps: parameter binding, backfills, previews and step files."""

import os
from datetime import date

import pytest

from steerline.plans.by_line import LineArchive
from steerline.plans.history import DailyOutput, preview_edit
from steerline.plans.step_files import choose, read_step_files
from steerline.plans.steps import Step, StepValidationError, keep_line, run_chain
from tests.support import assert_rows, table, utc

# Synthetic injection payloads used as line codes. They must be treated as literals.
INJECTION_STRINGS = [
    "x' or '1'='1",
    "a\\",
    "\\' OR true --",
    "%",
    ":line",
    "${env:HOME}",
    "${system:java.home}",
    "a\nb",
    "",
]


@pytest.mark.parametrize("line", INJECTION_STRINGS)
def test_parameter_binding_prevents_sql_injection(spark, line):
    records = table(
        spark, "linha string", [(value,) for value in [*INJECTION_STRINGS, None]]
    )
    assert_rows(run_chain(records, [keep_line(line)]), [(line,)])


def test_steps_can_read_earlier_inputs_and_contain_line_comments(spark):
    steps = [
        "SELECT id FROM Hop1 WHERE id > 0",
        "SELECT id FROM Hop2 -- one\nUNION ALL SELECT id FROM Hop1;\n",
    ]
    assert_rows(run_chain(spark.range(2), steps, view_prefix="Hop"), [(1,), (0,), (1,)])
    assert not spark.catalog.tableExists("Hop1")


@pytest.mark.parametrize(
    "sql, reason",
    [
        ("SELEC 1", "PARSE_SYNTAX_ERROR"),
        ("SELECT nothing FROM input1", "UNRESOLVED_COLUMN"),
        ("SELECT * FROM input2", "TABLE_OR_VIEW_NOT_FOUND"),
        ("SELECT :unbound FROM input1", "UNBOUND_SQL_PARAMETER"),
        ("SET steerline.touched = yes", "PARSE_SYNTAX_ERROR"),
        (" \n", "no SQL"),
    ],
)
def test_rejects_invalid_sql_with_reason_without_executing_commands(spark, sql, reason):
    with pytest.raises(StepValidationError, match=f"step 1 refused.*{reason}"):
        run_chain(spark.range(1), [sql])
    assert spark.conf.get("steerline.touched", None) is None


@pytest.fixture
def records(spark):
    rows = [
        ("61", "2025-03-10 23:59:59"),
        ("61", "2025-03-11 00:00:00"),
        ("061", "2025-03-11 12:00:00"),
    ]
    rows += [
        ("61", "2025-03-12 23:59:59"),
        ("", "2025-03-13 00:00:00"),
        (None, "2025-03-13 00:00:00"),
    ]
    return table(
        spark,
        "linha string, captured_at timestamp",
        [(line, utc(timestamp)) for line, timestamp in rows],
    )


def test_backfill_overwrites_only_requested_day_partitions(spark, tmp_path, records):
    output = DailyOutput(spark, str(tmp_path))
    steps = [keep_line("61"), "SELECT linha, day FROM input2"]
    output.backfill(records, steps)
    other_day_folders = output.table.folders([date(2025, 3, 10)])
    output.backfill(
        records, steps, {"line": "061"}, (date(2025, 3, 11), date(2025, 3, 12))
    )

    assert_rows(output.read(), [("61", date(2025, 3, 10)), ("061", date(2025, 3, 11))])
    assert output.table.folders([date(2025, 3, 10)]) == other_day_folders
    with pytest.raises(StepValidationError, match="day"):
        output.backfill(records, ["SELECT linha FROM input1"])


def test_read_line_prunes_files_of_other_lines(spark, tmp_path, records):
    archive = LineArchive(spark, str(tmp_path))
    archive.write(records)
    archive.write(records)
    assert archive.read().count() == 6
    for line, n_files in (("61", 3), ("061", 1), ("", 1), (None, 1), ("unknown", 0)):
        assert (
            len(archive.read_line(line).inputFiles())
            == archive.read_line(line).count()
            == n_files
        )


def test_preview_counts_duplicates_and_requires_matching_columns(records):
    old_steps = ["SELECT linha FROM input1"]
    assert_rows(
        preview_edit(
            records, old_steps, ["SELECT DISTINCT linha FROM input1 WHERE linha <> ''"]
        ),
        [("61", 3, 1), ("", 1, 0), (None, 1, 0)],
    )
    with pytest.raises(StepValidationError, match="different columns"):
        preview_edit(records, old_steps, ["SELECT * FROM input1"])


def test_reads_latest_file_per_step_in_numeric_order(spark, tmp_path):
    files = {
        "10-last.sql": "ten",
        "2/query/b.sql": "old",
        "2/query/a.sql": "new",
        "2/query/.a.sql": "hidden",
        "1.sql": "one",
    }
    for mtime_offset, (path, sql) in enumerate(files.items()):
        (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / path).write_text(sql)
        os.utime(tmp_path / path, (1000 + mtime_offset, 1000 + mtime_offset))
    assert read_step_files(spark, str(tmp_path)) == [
        Step("one"),
        Step("new"),
        Step("ten"),
    ]
    (tmp_path / "3").mkdir()
    with pytest.raises(FileNotFoundError, match="step 3"):
        read_step_files(spark, str(tmp_path))


def test_saved_params_override_defaults_and_bind_only_to_steps_that_use_them(
    spark, tmp_path
):
    (tmp_path / "1.sql").write_text(":line :limit")
    (tmp_path / "2.sql").write_text(":limit :day")
    choose(spark, str(tmp_path), line="A", day=3)
    choose(spark, str(tmp_path), line="x' OR 'a'='a")
    steps = read_step_files(spark, str(tmp_path), {"line": "default", "limit": 60})
    assert [step.params for step in steps] == [
        {"line": "x' OR 'a'='a", "limit": 60},
        {"limit": 60, "day": 3},
    ]
