"""Tests for table storage: atomic commits, idempotent batch writes and lossless CSV round trips."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from steerline.storage import csv_format, tables
from steerline.storage.folders import (
    CommitLog,
    Location,
    create_scratch_folder,
    scratch_scope,
)
from steerline.storage.tables import AppendedTable, VersionedTable
from steerline.streaming.job import FileSink
from tests.support import assert_rows, table, utc


def create_partition_df(spark, *rows):
    return table(spark, "part int, value string", rows)


def test_partition_overwrite_preserves_files_of_other_partitions(spark, tmp_path):
    target = VersionedTable(spark, str(tmp_path), ["part"])
    target.replace(create_partition_df(spark, (1, "a"), (2, "b"), (3, "c")))
    before_df = target.read()
    untouched_folders = target.folders([1])
    target.replace(create_partition_df(spark, (2, "B")), partitions=[2, 3])

    assert_rows(
        VersionedTable(spark, str(tmp_path), ["part"]).read(), [(1, "a"), (2, "B")]
    )
    assert target.folders([1]) == untouched_folders
    assert_rows(before_df, [(1, "a"), (2, "b"), (3, "c")])
    assert_rows(target.read([3, 4]), [])


def test_batch_writes_are_idempotent(spark, tmp_path):
    target = VersionedTable(spark, str(tmp_path), ["part"])
    for batch_id in (0, 0, 1, 1):
        assert target.append(create_partition_df(spark, (batch_id, "x")), batch_id) == [
            str(batch_id)
        ]
    target.merge(create_partition_df(spark, (1, "y")), lambda df: df, batch_id=1)
    assert_rows(target.read(), [(0, "x"), (1, "x")])


def test_failed_write_or_validation_is_not_committed(spark, tmp_path):
    target = VersionedTable(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        target.read()
    target.replace(create_partition_df(spark, (1, "kept")))

    def fail_validation(written_df):
        raise RuntimeError(f"{written_df.count()} rows refused")

    with pytest.raises(RuntimeError, match="1 rows refused"):
        target.replace(create_partition_df(spark, (1, "lost")), check=fail_validation)
    with pytest.raises(Exception, match="broken"):
        target.replace(
            spark.range(1).select(F.raise_error("broken").cast("string").alias("value"))
        )
    assert_rows(target.read(), [(1, "kept")])


def test_compacts_partition_when_appends_exceed_limit(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "_MAX_WRITES_PER_PARTITION", 2)
    target = VersionedTable(spark, str(tmp_path), ["part"])
    for batch_id in range(3):
        partitions = target.append(
            create_partition_df(spark, (1, str(batch_id)), (10 + batch_id, "once")),
            batch_id,
        )
    assert sorted(partitions) == ["1", "12"]
    assert (
        len(target.folders([1])) == 1
        and target.has_batch(2)
        and not target.has_batch(3)
    )
    assert_rows(target.read([1]), [(1, "0"), (1, "1"), (1, "2")])


def test_cleanup_deletes_only_replaced_files_written_by_current_run(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "_GRACE_S", 0)
    previous_writer = VersionedTable(spark, str(tmp_path))
    monkeypatch.setattr(tables, "_OWN_WRITES", {})
    current_writer = VersionedTable(spark, str(tmp_path))
    folders = []
    for writer, value in (
        (previous_writer, "theirs"),
        (current_writer, "replaced"),
        (current_writer, "current"),
    ):
        writer.replace(create_partition_df(spark, (1, value)))
        folders += writer.folders()
    assert [Path(folder).exists() for folder in folders] == [True, False, True]


def test_scratch_scope_deletes_its_folders_on_exit(spark):
    outside = Location(spark, create_scratch_folder(spark, "test"))
    with scratch_scope():
        inside = Location(spark, create_scratch_folder(spark, "test"))
        assert inside.exists()
    assert outside.exists() and not inside.exists()


def test_commit_log_returns_latest_entry_and_rejects_stale_writer(spark, tmp_path):
    writer, stale_writer = (CommitLog(Location(spark, str(tmp_path))) for _ in range(2))
    assert stale_writer.latest() is None
    for number in range(1, 12):
        writer.commit({"number": number})
        assert CommitLog(Location(spark, str(tmp_path))).latest() == {"number": number}
    with pytest.raises(FileExistsError):
        stale_writer.commit({"number": 0})


def test_csv_round_trip_is_lossless(spark, tmp_path):
    texts = [
        "a,b",
        'q"x',
        "b\\",
        '\\"',
        "l\nm",
        "c\rd",
        "e\r\nf",
        " s ",
        "",
        None,
        "#x",
        "é\t",
        '""',
        "null",
        "x" * 50_000,
    ]
    numbers = [float("nan"), float("-inf"), 0.1 + 0.2, 1e-300, None]
    times = [utc("0001-01-01 00:00:00"), utc("9999-12-31 23:59:59.999999"), None]
    rows = [
        (text, numbers[index % 5], times[index % 3], text)
        for index, text in enumerate(texts)
    ]
    schema = "first string, number double, at timestamp, last string"
    target = AppendedTable(spark, str(tmp_path), StructType.fromDDL(schema), "csv")
    assert_rows(target.read(), [])
    for _ in range(2):
        target.append(table(spark, schema, rows), batch_id=0)
    assert_rows(target.read(), rows)


def test_scratch_folders_are_created_under_session_checkpoint_dir(spark):
    root = spark.conf.get("spark.checkpoint.dir", None)
    first = create_scratch_folder(spark, "test")
    second = create_scratch_folder(spark, "test")
    assert first != second
    assert Path(first).parent == Path(root or spark.sparkContext.getCheckpointDir())


@pytest.mark.parametrize("single_file, n_files", [(False, 2), (True, 1)])
def test_large_csv_batch_is_split_unless_single_file_is_set(
    spark, tmp_path, single_file, n_files
):
    df = spark.range(csv_format.ROWS_PER_FILE + 1, numPartitions=1).withColumn(
        "text", F.lit("two\nlines")
    )
    df.write.parquet(f"{tmp_path}/in")
    sink = FileSink(spark, f"{tmp_path}/out", "csv")
    reader = spark.readStream.schema(df.schema)
    sink.start(
        reader.parquet(f"{tmp_path}/in"), interval=None, single_file=single_file
    ).awaitTermination()
    sink.append(df, 1, single_file)
    output_df = sink.read(df.schema)
    assert len(output_df.inputFiles()) == 2 * n_files
    assert output_df.filter(F.col("text") == "two\nlines").count() == 2 * (
        csv_format.ROWS_PER_FILE + 1
    )
