"""Tests for reading snapshots and result files. All malformed files here are synthetic."""

import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from steerline.analytics import current
from steerline.sources import csv_snapshots, json_snapshots, result_files
from steerline.sources.csv_snapshots import EXPECTED_HEADER
from steerline.sources.inbox import split_by_arrival
from tests.support import (
    create_archive_df,
    assert_rows,
    create_files_df,
    collect_rows,
    table,
    utc,
)

NOON = utc("2025-03-16 12:00:00")


def test_unquoted_numbers_in_string_fields_preserve_original_text(spark):
    body = '{"veiculos": [{"linha": 3E1, "codigo": 1.50, "trajeto": "\\"linha\\": 1.0"}, {"linha": -0, "codigo": 7}]}'
    records = json_snapshots.json_records(
        create_files_df(spark, body, '{"veiculos": [{"linha": -0}]}')
    )
    expected = [("3E1", "1.50", '"linha": 1.0'), ("-0", "7", None), ("-0", None, None)]
    assert_rows(records.select("linha", "codigo", "trajeto"), expected)


def test_parses_numbers_without_floating_point_precision_loss(spark):
    cases = [
        ('{"datahora":1742034394999.99999}', None, None, 1742034394999),
        ('{"datahora":9007199254740993.0}', None, None, 9007199254740993),
        ('{"codigo":1E400}', "1E400", None, None),
        (
            '{"codigo":[1.50,3E1,{"a b":-0,"c":"2.50"}]}',
            '[1.50,3E1,{"a b":-0,"c":"2.50"}]',
            None,
            None,
        ),
        (
            '{"linha":"x","linha":"y"},"{\\"linha\\":\\"z\\"}","\\u007b}"',
            None,
            "y",
            None,
        ),
    ]
    records = json_snapshots.json_records(
        create_files_df(spark, *(f'{{"veiculos":[{case[0]}]}}' for case in cases))
    )
    expected = [(file_id, *case[1:]) for file_id, case in enumerate(cases)]
    assert_rows(records.select("file_id", "codigo", "linha", "datahora"), expected)


def test_nested_values_preserve_whitespace_and_escapes(spark):
    values = ['{"a": [1.50, 2], "b" : "x\\/\\u00e9 \\"]}"}', "[\n  ]"]
    values += ["[ " * 40 + "]" * 40, "[" * 200 + "1.0" + "]" * 200]
    body = ' {{"more": [[]], "veiculos" : ["[1]", [{{}}], {{"codigo": {0}, "sensores": {0}, "linha": "[\\/]"}}]}}\n'
    files = create_files_df(
        spark, *map(body.format, values), '{"x": {}, "y": {}, "veiculos": "[{}]"}'
    )
    expected = [(3, value, "[/]") for value in values]
    assert_rows(
        json_snapshots.json_records(files).select("record_no", "codigo", "linha"),
        expected,
    )
    assert_rows(
        json_snapshots.json_records_with_extras(files).select(
            "record_no", "extra.sensores", "linha"
        ),
        expected,
    )


def test_skips_non_object_elements_and_preserves_array_positions(spark):
    bodies = [
        '{"veiculos": [1, {"codigo": "a"}, "{\\"codigo\\": \\"b\\"}", null, [{}], {}]}',
        '{"veiculos": [2, {"codigo": "x", "codigo": "y"}]}',
    ]
    records = json_snapshots.json_records(create_files_df(spark, *bodies))
    assert_rows(
        records.select("file_id", "record_no", "codigo"),
        [(0, 2, "a"), (0, 6, None), (1, 2, "y")],
    )


def test_body_must_be_single_valid_json_object(spark):
    bodies = [
        '{"a": NaN}',
        '{"a": 01}',
        '{"a": 1,}',
        '{"a": "\n"}',
        '{"a": 1}]',
        '{},{"_end":1}]',
        "5",
        '"{}"',
        "\t{}\r\n",
    ]
    parsed_df = json_snapshots.parse_documents(create_files_df(spark, *bodies))
    assert_rows(parsed_df.filter("well_formed").select("body"), [("\t{}\r\n",)])


def test_duplicate_key_is_counted_once_with_last_value(spark):
    body = (
        '{"veiculos": [{"a": 1, "a": null}, {"a": null, "b": {"c": 1}, "a": 2, "": 0}]}'
    )
    expected = [(1, "a", 2, 1, 1, 0), (1, "b", 1, 0, 1, 1), (1, "", 1, 0, 1, 1)]
    assert_rows(
        json_snapshots.profile_record_keys(create_files_df(spark, body)), expected
    )


def test_capture_time_requires_exact_file_name_format_and_valid_timestamp(spark):
    names = [
        "brt_20240229235959.json",
        "brt_20250229000000.json",
        "brt_20250101240000.json",
        "brt_00000101000000.json",
    ]
    names += [
        "brt_20240229235959.json\n",
        "xbrt_20240229235959.json",
        "brt_2024022923595.json",
    ]
    times = table(spark, "file_name string", [(name,) for name in names]).select(
        json_snapshots.capture_time()
    )
    assert collect_rows(times) == [(utc("2024-02-29 23:59:59"),), *[(None,)] * 6]


def test_drops_malformed_lines_regardless_of_column_pruning(spark):
    lines = [
        "1,0,0,40,0,ida,0,x,junk",
        "2,0,0",
        "3,0,0,40,0,ida,0,x,y,0",
        "4,12D,0,40,0,ida,0,x,0",
        "",
    ]
    files = create_files_df(
        spark, "\r\n".join([EXPECTED_HEADER, *lines]), "linha,codigo\n40,5"
    )
    assert_rows(csv_snapshots.drop_malformed(files).select("codigo"), [("1",)])
    assert csv_snapshots.drop_malformed(files).count() == 1
    rejected_df = csv_snapshots.find_malformed_lines(files).select(
        "file_id", "line_no", "reason"
    )
    assert_rows(
        rejected_df,
        [(0, 3, "short"), (0, 4, "long"), (0, 5, "number"), (1, 2, "header")],
    )
    assert_rows(csv_snapshots.find_unexpected_headers(files), [(1, 1, "linha,codigo")])


def test_inferred_schema_supports_streaming_reads(spark, tmp_path):
    bodies = ["linha,n,speed\n40,1,2", "linha,n,speed\n702A1,2,2.5"]
    schema = csv_snapshots.build_feed_schema(
        csv_snapshots.infer_columns(create_files_df(spark, *bodies)), feed_id=1
    )
    assert schema == StructType.fromDDL("linha string, n bigint, speed double")
    assert spark.readStream.schema(schema).csv(str(tmp_path), header=True).isStreaming


def test_split_by_arrival_returns_each_row_once_in_order(spark):
    df = table(spark, "at bigint", [(-(2**63),), (0,), (0,), (2**63 - 1,)])
    assert [collect_rows(part) for part in split_by_arrival(df, "at", 3)] == [
        [(-(2**63),)],
        [(0,), (0,)],
        [(2**63 - 1,)],
    ]


def create_snapshot_files_df(spark, bodies_per_feed: dict[int, list[str]]):
    rows = [
        (
            100 * feed_id + index,
            feed_id,
            f"brt_202503161200{index:02d}.json",
            NOON,
            body,
        )
        for feed_id, bodies in bodies_per_feed.items()
        for index, body in enumerate(bodies)
    ]
    return create_archive_df(spark, "json_files", rows)


def test_uses_latest_valid_snapshot_regardless_of_error_count(spark):
    def build_snapshot(code: str, line: str = "61") -> str:
        return f'{{"veiculos": [{{"codigo": "{code}", "linha": "{line}"}}]}}'

    errors = ['{"Message": "down"}', "<html>"] * 10
    files = create_snapshot_files_df(
        spark,
        {
            1: [build_snapshot("older"), build_snapshot("behind errors"), *errors],
            2: [build_snapshot("gone"), '{"veiculos": []}'],
            3: [build_snapshot("gone"), build_snapshot("other line", "061")],
            4: errors,
            5: [build_snapshot("older"), build_snapshot("newest"), errors[0]],
        },
    )
    assert_rows(
        current.locate_line(files, "61").select("feed_id", "codigo"),
        [(1, "behind errors"), (5, "newest")],
    )


def test_compaction_is_incremental_and_idempotent(spark, tmp_path):
    rows = [
        (1, 1, "a.csv", NOON, 0, "h\nx\nx\n"),
        (2, 1, "b.csv", NOON, 1, "h\n"),
        (3, 1, "c.csv", NOON, None, "h\nstray"),
    ]
    compacted = result_files.CompactedResults(spark, str(tmp_path))
    compacted.add(create_archive_df(spark, "result_files", rows))
    files = create_archive_df(
        spark, "result_files", [*rows, (4, 1, "d.csv", NOON, 2, "h\n\ny")]
    )
    compacted.add(files)
    folders = compacted.table.folders()
    compacted.add(files)

    assert compacted.table.folders() == folders
    assert_rows(
        compacted.table.read().select("file_id", "line_text"),
        [(1, "x"), (1, "x"), (4, "y")],
    )
    assert_rows(compacted.report(files), [(1, NOON, 3, 1, 3, 0, 2)])


def test_compaction_is_not_published_if_records_are_missing(
    spark, tmp_path, monkeypatch
):
    explode_lines = result_files.explode_lines
    monkeypatch.setattr(
        result_files,
        "explode_lines",
        lambda files: explode_lines(files).filter(F.col("line_no") != 2),
    )
    compacted = result_files.CompactedResults(spark, str(tmp_path))
    with pytest.raises(RuntimeError, match="not published"):
        compacted.add(
            create_archive_df(
                spark, "result_files", [(1, 1, "a.csv", NOON, 0, "h\nx\ny")]
            )
        )
    assert not compacted.table.exists()
