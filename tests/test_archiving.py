"""Tests for archiving processed snapshots from an inbox. All test files are synthetic."""

import json
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from steerline.streaming.archiving import InboxLoader
from tests.support import assert_rows


def body(*vehicles: str) -> str:
    return json.dumps({"veiculos": [{"codigo": vehicle} for vehicle in vehicles]})


def deliver(folder: Path, files: dict[str, str]) -> None:
    for relative_path, text in files.items():
        (folder / relative_path).parent.mkdir(parents=True, exist_ok=True)
        (folder / relative_path).write_text(text)


def read_folder_contents(folder: Path) -> dict[str, str]:
    return {
        str(path.relative_to(folder)): path.read_text()
        for path in folder.rglob("*")
        if path.is_file()
    }


def make_loader(spark, folder: Path, archive: str | None = "archive") -> InboxLoader:
    return InboxLoader(
        spark,
        str(folder / "in"),
        str(folder / "out"),
        archive and str(folder / archive),
    )


def crash(*_) -> None:
    raise InterruptedError("crashed")


def test_loads_exactly_once_after_crashes_before_and_during_archiving(spark, tmp_path):
    first = {
        "1/20~5~a.json": body("second"),
        "1/10~9~a.json": body("a", "a"),
        "2/a b.json": body("b"),
        "2/c.json": "{",
    }
    later = {
        "1/30~1~a.json": body("third"),
        "1/1~2~d.json": "",
        "1/2~3~d.json": body("after a blank"),
    }
    later["3/e.json"] = body("e")
    ignored_files = {
        "1/f.JSON": body("stray"),
        "1/f.json.tmp": "",
        "notes/g.json": body("stray"),
    }
    deliver(tmp_path / "in", first | ignored_files)
    deliver(tmp_path / "archive", {"3/e.json": "was here before"})

    fails_on_append = make_loader(spark, tmp_path)
    fails_on_move = make_loader(spark, tmp_path)
    fails_on_append.ledger.append = fails_on_move.move_taken = crash
    for loader in (fails_on_append, fails_on_move):
        with pytest.raises(StreamingQueryException, match="crashed"):
            loader.run(loader.stream())
        assert read_folder_contents(tmp_path / "in") == first | ignored_files
    (tmp_path / "archive/1").mkdir()
    (tmp_path / "in/1/10~9~a.json").rename(tmp_path / "archive/1/10~9~a.json")

    deliver(tmp_path / "in", later)
    for _ in range(2):
        loader = make_loader(spark, tmp_path)
        loader.run(loader.stream())
        assert read_folder_contents(tmp_path / "in") == ignored_files
        name_collisions = {"3/e.json": "was here before", "3/e.json.1": body("e")}
        assert (
            read_folder_contents(tmp_path / "archive")
            == first | later | name_collisions
        )
        assert_rows(
            loader.archive.read().select("feed_id", "codigo"),
            [(1, "a"), (1, "a"), (2, "b"), (3, "e")],
        )


def test_moving_files_requires_archive_outside_inbox(spark, tmp_path):
    deliver(tmp_path / "in", {"1/a.json": body("a")})
    with pytest.raises(ValueError, match="outside"):
        make_loader(spark, tmp_path, "in/9")
    loader = make_loader(spark, tmp_path, None)
    loader.run(loader.stream())
    assert read_folder_contents(tmp_path / "in") == {"1/a.json": body("a")}
    assert_rows(loader.result().select("file_name", "n_records"), [("a.json", 1)])


def test_backlog_is_archived_after_crash_without_tracking_files_in_source_log(
    spark, tmp_path
):
    first = {"1/a.json": body("a"), "-2/b c.json": body("b")}
    later = {"1/d.json": body("d"), "1/e.json": ""}
    deliver(tmp_path / "in", first | {"1/f.txt": "stray"})
    fails_on_move = make_loader(spark, tmp_path)
    fails_on_move.move_taken = crash
    with pytest.raises(StreamingQueryException, match="crashed"):
        fails_on_move.run(fails_on_move.stream(backlog=True))

    deliver(tmp_path / "in", later)
    for _ in range(2):
        loader = make_loader(spark, tmp_path)
        loader.run(loader.stream(backlog=True))
        assert read_folder_contents(tmp_path / "in") == {"1/f.txt": "stray"}
        assert read_folder_contents(tmp_path / "archive") == first | later
        assert_rows(
            loader.archive.read().select("feed_id", "codigo"),
            [(1, "a"), (-2, "b"), (1, "d")],
        )
    assert not any(
        ".json" in entry.read_text()
        for entry in tmp_path.glob("out/checkpoint/sources/0/[0-9]*")
    )
