"""End-to-end CLI tests using files on disk."""

import json
import re
import shutil
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from steerline.cli import discover_jobs, main
from steerline.sources.inbox import Inbox
from steerline.streaming.job import FileSink
from tests.support import assert_rows, table

REPOSITORY = Path(__file__).parent.parent
EXAMPLE_STEPS = str(REPOSITORY / "examples" / "steps")


@pytest.fixture
def snapshots(tmp_path) -> str:
    """Write snapshots for two feeds, where the second feed's latest response is an error."""
    vehicles = [
        {"codigo": code, "linha": line, "latitude": 1, "longitude": 2}
        for code, line in ("a7", "b8")
    ]
    payloads = {
        "1/brt_20250316100000.json": {"veiculos": vehicles},
        "2/brt_20250316100000.json": {"veiculos": [vehicles[0] | {"codigo": "c"}]},
        "2/brt_20250316100100.json": {"Message": "down"},
    }
    for name, payload in payloads.items():
        path = tmp_path / "in" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(json.dumps(payload))
    return str(tmp_path / "in")


def test_run_can_be_replayed_with_different_line(spark, snapshots, tmp_path, capsys):
    def run_cli(*options: str) -> str:
        command = [
            "run",
            snapshots,
            EXAMPLE_STEPS,
            str(tmp_path / "out"),
            "--once",
            "--files-per-batch",
            "0",
        ]
        assert main([*command, *options]) == 0
        return capsys.readouterr().out.removeprefix("output: ").strip()

    first_path = run_cli("--line", "7")
    replay_path = run_cli("--line", "8", "--replay-from", "1", "--single-file")
    assert_rows(
        spark.read.csv(first_path, header=True).select("codigo", "linha"),
        [("a", "7"), ("c", "7")],
    )
    assert_rows(
        spark.read.csv(replay_path, header=True).select("codigo", "linha"), [("b", "8")]
    )


def test_steer_overrides_line_option(spark, snapshots, tmp_path, capsys):
    steps_dir = str(shutil.copytree(EXAMPLE_STEPS, tmp_path / "steps"))
    assert main(["steer", steps_dir, "8"]) == 0
    assert (
        main(
            [
                "run",
                snapshots,
                steps_dir,
                str(tmp_path / "out"),
                "--once",
                "--files-per-batch=0",
                "--line=7",
            ]
        )
        == 0
    )
    output_path = capsys.readouterr().out.removeprefix("output: ").strip()
    assert_rows(
        spark.read.csv(output_path, header=True).select("codigo", "linha"), [("b", "8")]
    )


def test_step_files_with_declared_keys_emit_changelog(
    spark, snapshots, tmp_path, capsys
):
    steps_dir = str(REPOSITORY / "examples" / "totals")
    assert (
        main(
            [
                "run",
                snapshots,
                steps_dir,
                str(tmp_path / "out"),
                "--once",
                "--files-per-batch=0",
            ]
        )
        == 0
    )
    changelog_df = spark.read.csv(
        capsys.readouterr().out.removeprefix("output: ").strip(), header=True
    )
    assert_rows(changelog_df, [("7", "2", "1", "0"), ("8", "1", "1", "0")])


def test_load_moves_inbox_files_to_archive(snapshots, tmp_path):
    assert (
        main(
            [
                "load",
                snapshots,
                str(tmp_path / "out"),
                "--archive",
                str(tmp_path / "old"),
                "--once",
            ]
        )
        == 0
    )
    assert [
        len(list(Path(folder).rglob("*.json")))
        for folder in (snapshots, tmp_path / "old")
    ] == [0, 3]


def test_locate_uses_latest_valid_snapshot_per_feed(spark, snapshots, tmp_path):
    assert (
        main(["locate", snapshots, "--line", "7", "--save", str(tmp_path / "now")]) == 0
    )
    assert_rows(
        spark.read.parquet(str(tmp_path / "now")).select("feed_id", "label"),
        [(1, "7; a"), (2, "7; c")],
    )


def test_markers_reads_result_directory(spark, tmp_path, capsys):
    (tmp_path / "part-0.csv").write_text(
        "codigo,linha,latitude,longitude\na,7,1.5,2.5\nb,8,1,2\n"
    )
    assert main(["markers", str(tmp_path), "--line", "7"]) == 0
    stdout = capsys.readouterr().out
    assert "7; a" in stdout and "8; b" not in stdout


def test_markers_reads_all_files_of_latest_batch_even_if_empty(spark, tmp_path, capsys):
    inbox = Inbox(spark, str(tmp_path / "in"), "codigo string, linha string")
    sink = FileSink(spark, str(tmp_path), "csv")
    query = sink.start(
        inbox.stream().filter("codigo <> 'none'").repartition(3), "20 milliseconds"
    )
    printed_codes = []
    for batch in range(11):
        codes = ["none"] if batch == 10 else [f"{batch}{letter}" for letter in "abc"]
        inbox.deliver(
            table(spark, inbox.schema, [(code, "7") for code in codes]).coalesce(1)
        )
        query.processAllAvailable()
        if batch >= 8:
            assert main(["markers", sink.path, "--line", "7"]) == 0
            printed_codes.append(
                sorted(re.findall(r"7; (\w+)", capsys.readouterr().out))
            )
    query.stop()
    assert printed_codes == [["8a", "8b", "8c"], ["9a", "9b", "9c"], []]


def test_job_parses_typed_settings_and_lists_valid_ones_on_unknown_key(
    spark, awkward_archive, tmp_path, capsys
):
    out_dir = tmp_path / "stored"
    save_path = str(tmp_path / "rows")
    command = ["job", "backfill_days", awkward_archive]
    settings = [
        f"--set=out={out_dir}",
        "--set=line=061",
        "--set=days=2025-03-12..2025-03-20",
    ]
    assert main([*command, *settings, "--save", save_path]) == 0
    lines_df = (
        spark.read.parquet(save_path)
        .select("linha", F.col("day") >= date(2025, 3, 12))
        .distinct()
    )
    assert_rows(lines_df, [("BRTLAGO", False), ("061", True)])
    assert any(out_dir.iterdir())
    assert main([*command, "--set=size=3"]) == 1
    assert "its settings are: out, line, days" in capsys.readouterr().err


def test_missing_directory_and_invalid_sql_exit_with_error_message(
    spark, snapshots, tmp_path, capsys
):
    steps_dir = tmp_path / "steps"
    out_dir = str(tmp_path / "out")
    assert main(["run", snapshots, str(steps_dir), out_dir, "--once"]) == 1
    assert "does not exist" in capsys.readouterr().err
    steps_dir.mkdir()
    (steps_dir / "1.sql").write_text("SELECT no_such_column FROM input1")
    assert main(["run", snapshots, str(steps_dir), out_dir, "--once"]) == 1
    assert "step 1 refused" in capsys.readouterr().err


def test_readme_lists_every_job():
    documented_names = set(
        re.findall(r"`(\w+)`", (REPOSITORY / "README.md").read_text("utf-8"))
    )
    assert not discover_jobs().keys() - documented_names
