"""Edge-case tests for column functions."""

import csv
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from steerline.functions import checks, clock, geo, spacing, text
from tests.support import assert_rows, haversine_m, collect_rows, table, utc


def evaluate(spark, data_type: str, values, column_fn) -> list:
    df = table(spark, f"value {data_type}", [(value,) for value in values])
    return [row[0] for row in collect_rows(df.select(column_fn(F.col("value"))))]


def test_epoch_ms_truncates_toward_zero_and_returns_null_when_out_of_range(spark):
    expected = {
        1999: utc("1970-01-01 00:00:01"),
        -1500: utc("1969-12-31 23:59:59"),
        1501400900999: utc("2017-07-30 07:48:20"),
        253402300799999: utc("9999-12-31 23:59:59"),
        253402300800000: None,
        -62135596801000: None,
        10**18: None,
        -(2**63): None,
        None: None,
    }
    assert evaluate(spark, "bigint", expected, clock.epoch_ms_to_timestamp) == list(
        expected.values()
    )


def test_local_text_ignores_session_time_zone_dst(spark):
    expected = {
        1741602241000: "2025-03-10T07:24:01.000-03:00",
        1741498200000: "2025-03-09T02:30:00.000-03:00",
        -62135586000000: "0001-01-01T00:00:00.000-03:00",
        -62135586001000: None,
    }
    actual = evaluate(
        spark,
        "bigint",
        expected,
        lambda value: clock.local_text(clock.epoch_ms_to_timestamp(value)),
    )
    assert actual == list(expected.values())
    assert clock.format_utc_offset(timedelta(hours=5, minutes=30)) == "+05:30"


def test_pre_epoch_timestamps_floor_to_day_and_period_start(spark):
    values = [utc("1969-12-31 23:59:59.999999")]
    assert evaluate(spark, "timestamp", values, clock.utc_day) == [values[0].date()]
    assert evaluate(
        spark, "timestamp", values, lambda ts: clock.period_start(ts, 900)
    ) == [utc("1969-12-31 23:45:00")]


def test_is_timely_has_microsecond_precision(spark):
    poll_ts = utc("1970-01-01 02:00:00.000001")
    records_df = table(
        spark,
        "captured_at timestamp, datahora bigint",
        [(poll_ts, ms) for ms in (3600000, 3600001, 10800000, 10800001)],
    )
    assert [row[0] for row in collect_rows(records_df.select(checks.is_timely()))] == [
        False,
        True,
        True,
        False,
    ]


def test_to_double_accepts_only_decimal_and_scientific_notation(spark):
    expected = {"-1.5": -1.5, "+2": 2.0, "3E1": 30.0, ".5": 0.5, "5.": 5.0}
    expected |= dict.fromkeys(
        ["12D", "NaN", "Infinity", " 1", "1\n", "1,5", "0x10", "1e", "١", "", None]
    )
    assert evaluate(spark, "string", expected, text.to_double) == list(
        expected.values()
    )


def test_to_bigint_is_exact_up_to_64_bits(spark):
    expected = {
        "9223372036854775807": 2**63 - 1,
        "-9223372036854775808.9": -(2**63),
        "9223372036854775808": None,
        "1.742034394E12": 1742034394000,
        "-0.9": 0,
        "0e999": 0,
        "1e-999999999": 0,
        "1e999999999": None,
        "null": None,
    }
    assert evaluate(spark, "string", expected, text.to_bigint) == list(
        expected.values()
    )


def test_csv_line_round_trips(spark):
    values = [
        "plain",
        "a,b",
        'say "hi"',
        "one\ntwo",
        "cr\rlf\r\n",
        " outer ",
        "back\\slash",
        "#1",
        "é" * 5000,
    ]
    lines = evaluate(spark, "string", values, lambda _: text.csv_line("value", "value"))
    assert list(csv.reader(lines)) == [[value, value] for value in values]
    assert evaluate(
        spark, "string", [None, "", "#1"], lambda _: text.csv_line("value", "value")
    ) == [",", '"",""', "#1,#1"]


def test_split_quoted_parses_fields_and_returns_null_for_unclosed_quote(spark):
    expected = {
        "a,,b,": ["a", "", "b", ""],
        '"a,""b""",c\\,""': ['a,"b"', "c\\", ""],
        'a,"cut': None,
    }
    expected['"' + 'x""' * 20_000 + '"'] = ['x"' * 20_000]
    assert evaluate(spark, "string", expected, text.split_quoted) == list(
        expected.values()
    )


def test_marker_label_skips_nulls_and_rounds_half_up(spark):
    schema = (
        "linha string, codigo string, sentido string, velocidade double, trajeto string"
    )
    records_df = table(
        spark,
        schema,
        [
            ("61", "7", "ida", 2.675, "A X B"),
            ("61", None, None, None, None),
            ("61", "7", None, -0.001, ""),
        ],
    )
    assert_rows(
        records_df.select(text.marker_label()),
        [("61; 7; ida; 2.68; A X B",), ("61",), ("61; 7; 0.00; ",)],
    )


@pytest.mark.parametrize(
    "a, b",
    [
        ((-20.3, -41.5), (-20.31, -41.49)),
        ((10, 179.999), (10, -179.999)),
        ((45, 90), (-45, -90)),
    ],
)
def test_distance_matches_haversine(spark, a, b):
    start, end = (
        F.struct(
            F.lit(float(lat)).alias("latitude"), F.lit(float(lon)).alias("longitude")
        )
        for lat, lon in (a, b)
    )
    assert spark.range(1).select(geo.distance_m(start, end)).first()[
        0
    ] == pytest.approx(haversine_m(a, b))


def test_packed_cells_preserve_sort_order_and_round_trip(spark):
    cells = [(-3, 5), (-1, -737280), (-1, 0), (0, -1), (368640, 737280)]
    packed_df = table(spark, "y int, x int", cells).select(
        geo.pack_cell(F.col("y"), F.col("x")).alias("cell")
    )
    assert (
        collect_rows(packed_df.orderBy("cell").select(*geo.unpack_cell(F.col("cell"))))
        == cells
    )


@pytest.mark.parametrize("size", [1, 2, 100, 256, 257])
def test_nearest_neighbour_skips_sweep_for_small_inputs_with_same_result(
    monkeypatch, size
):
    rng = np.random.default_rng(size)
    snapshot = (
        rng.integers(0, 30, (size, 3)) / 7,
        rng.integers(0, 12, size),
        rng.integers(0, 40, size),
    )
    with monkeypatch.context() as patch:
        patch.setattr(spacing, "_FEW_POINTS", 0)
        sweep_result = spacing._nearest_neighbour_chords(*snapshot)
    if size <= spacing._FEW_POINTS:
        monkeypatch.setattr(np, "lexsort", None)
    assert (
        spacing._nearest_neighbour_chords(*snapshot).tolist() == sweep_result.tolist()
    )
