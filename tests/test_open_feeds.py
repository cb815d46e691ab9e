"""Tests for chains over feeds of any schema or format, and for output expiry. All test files are synthetic."""

import json
from datetime import date
from pathlib import Path

from steerline.jobs.workflows import line_filter_step
from steerline.sources.csv_snapshots import EXPECTED_HEADER
from steerline.sources.inbox import Inbox
from steerline.sources.inference import Inference
from steerline.sources.open_csv import OpenCsv
from steerline.storage import tables
from steerline.streaming.expiry import ExpiringChain, expire_output
from steerline.streaming.open_feeds import (
    inferred_csv_workflow,
    mixed_workflow,
    open_json_workflow,
)
from tests.chains import TRIGGER_INTERVAL, Chain
from tests.support import create_archive_df, assert_rows, create_files_df, table, utc

SELECT_ALL_SQL = "SELECT * FROM input1"


def test_headerless_files_preserve_values_without_widening_schema(spark):
    headerless_csvs = [f"v{i},w{i}\n1,2\n" for i in range(300)]
    files_df = create_files_df(
        spark,
        *headerless_csvs,
        "codigo,seats,rare\n7,40,x\n",
        "seats,codigo\n,8\n",
        "asked\n5\n",
    )
    reader = OpenCsv(further_columns=1)
    types = reader.column_types(files_df, {"codigo", "asked", "select"})
    assert types == {"asked": "bigint", "codigo": "string", "seats": "bigint"}
    parsed_df = (
        reader.records(files_df, types)
        .filter("file_id >= 299")
        .select("seats", "other_fields")
    )
    assert_rows(
        parsed_df,
        [
            (None, '{"v299":"1","w299":"2"}'),
            (40, '{"rare":"x"}'),
            (None, None),
            (None, None),
        ],
    )


def test_quote_parsing_and_extended_type_inference_are_optional(spark):
    lines = [
        '"a,b",on,at',
        '"x, ""y""\\",true,2025-03-10 12:00:00',
        '"",FALSE,2025-03-10T09:00:00.5-03:00',
        '"open,,',
    ]
    files_df = create_files_df(spark, "\n".join(lines))
    reader = OpenCsv(quoted=True, inference=Inference(further_types=True))
    types = reader.column_types(files_df, {"on"})
    assert types == {"a,b": "string", "at": "timestamp", "on": "boolean"}
    expected = [
        ('x, "y"\\', utc("2025-03-10 12:00:00"), True),
        (None, utc("2025-03-10 12:00:00.5"), False),
    ]
    assert_rows(reader.records(files_df, types).select("`a,b`", "at", "on"), expected)
    assert set(OpenCsv(quoted=True).column_types(files_df, {"on"}).values()) == {
        "string"
    }


def test_step_infers_csv_schema_once_and_reuses_it_on_restart(spark, tmp_path):
    schema = "linha string, seats string, door string, unused int"
    chain = Chain(spark, tmp_path, schema, csv_handoff=Inference(further_types=True))
    chain.deliver(("061", "40", "true", None)).deliver(("3E1", None, "False", None))
    second_step_sql = (
        "SELECT linha, seats + 1 AS n, door, typeof(unused) AS kind FROM input2"
    )
    with chain.open(SELECT_ALL_SQL, second_step_sql).start(
        TRIGGER_INTERVAL
    ) as first_run:
        first_run.drain()
    resumed_run = chain.deliver((' a,"b"\r\n', "2.5", "ajar", 1)).open().run()
    expected = [
        ("061", 41, True, "string"),
        ("3E1", None, False, "string"),
        (' a,"b"\r\n', None, None, "string"),
    ]
    assert_rows(resumed_run.output(), expected)
    assert all(path.endswith(".csv") for path in resumed_run.output(1).inputFiles())


def test_first_step_limits_files_per_batch_and_reads_oldest_first(spark, tmp_path):
    make_csv = f"{EXPECTED_HEADER}\n{{}},1,1,BRTLAGO,1,ida,1,x,1\n".format
    rows = [
        (i, 1, "a.csv", utc(f"2025-03-15 10:0{5 - i}:00"), make_csv(i))
        for i in range(5)
    ]
    create_archive_df(spark, "csv_files", rows).write.parquet(
        f"{tmp_path}/csv_files.parquet"
    )
    settings = {
        "files_per_batch": 2,
        "interval": "20 milliseconds",
        "single_file": True,
    }
    result_df = line_filter_step(
        spark, str(tmp_path), out=str(tmp_path / "out"), **settings
    )
    with_file_df = spark.read.csv(result_df.inputFiles(), header=True).selectExpr(
        "input_file_name() AS file", "codigo"
    )
    assert_rows(
        with_file_df.groupBy("file").agg({"codigo": "max"}).drop("file"), zip("420")
    )


def test_expiry_deletes_files_but_retains_rows_not_yet_consumed_downstream(
    spark, tmp_path, monkeypatch
):
    chain = ExpiringChain(
        spark, str(tmp_path), [SELECT_ALL_SQL, "SELECT * FROM input2"]
    )
    inbox = Inbox(spark, str(tmp_path / "inbox"), "id int, captured_at timestamp")

    def ingest_days(last_step: int, *days: int) -> None:
        chain.through = last_step
        inbox.deliver(
            table(
                spark,
                inbox.schema,
                [(day, utc(f"2025-03-{day} 23:59:59")) for day in days],
            )
        )
        chain.run(inbox.stream())

    ingest_days(2, 10, 11, 14)
    ingest_days(1, 12)
    cutoffs = {1: date(2025, 3, 13), 2: date(2025, 3, 11)}
    assert expire_output(spark, str(tmp_path), cutoffs, grace_s=0) == ({1: 2, 2: 1}, {})
    on_disk_df = spark.read.parquet(f"{tmp_path}/step-1/data", recursiveFileLookup=True)
    assert_rows(on_disk_df.select("id"), zip([12, 14]))
    ingest_days(2, 15)
    assert_rows(chain.result().select("id"), zip([11, 12, 14, 15]))

    monkeypatch.setattr(tables, "_OWN_WRITES", {})
    expired, undeleted = expire_output(
        spark, str(tmp_path), {2: date(2025, 3, 13)}, grace_s=0
    )
    assert (
        expired == {2: 2}
        and len(undeleted) == 2
        and all(Path(p).exists() and undeleted[p] for p in undeleted)
    )
