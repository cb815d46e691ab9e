"""Tests for record repair: each type of corruption is corrected and all other values are unchanged."""

import math

from steerline.analytics.repairs import repair_records
from tests.support import create_archive_df, assert_rows, utc

POLL_TIME = utc("2025-03-10 08:00:00")
VALID_RECORD = {
    "feed_id": 1,
    "captured_at": POLL_TIME,
    "latitude": -20.25,
    "longitude": -41.5,
    "datahora": int(POLL_TIME.timestamp()) * 1000,
    "id_migracao_trajeto": 7.0,
    "linha": "12D",
    "sentido": "ida",
}
REPAIRABLE_CASES = [
    ({"latitude": -41.5, "longitude": -20.25}, "swapped"),
    ({"latitude": -20_250_000.0}, "decimal_point"),
    ({"latitude": -20_250_000.0, "longitude": -41_500_000.0}, "decimal_point"),
    ({"datahora": int(POLL_TIME.timestamp())}, "seconds"),
    ({"linha": "12d "}, "line"),
    ({"linha": None, "sentido": ""}, "line,direction"),
    (
        {"sentido": "IDA", "id_migracao_trajeto": None, "longitude": -41_500_000.0},
        "decimal_point,direction",
    ),
]
UNCHANGED_CASES = [
    *[{}] * 9,
    {"latitude": 0.0, "longitude": 0.0},
    {"latitude": math.nan, "datahora": 2**63 - 1},
    {"latitude": 48.0, "datahora": -(2**63)},
    {"linha": "61", "sentido": "volta"},
    {"linha": "", "sentido": None, "id_migracao_trajeto": 0.0},
    {"feed_id": 2, "latitude": -41.5, "longitude": -20.25},
]


def test_repairs_corrupt_records_and_leaves_ambiguous_records_unchanged(spark):
    records = [VALID_RECORD | case for case, _ in REPAIRABLE_CASES] + [
        VALID_RECORD | case for case in UNCHANGED_CASES
    ]
    records_with_ids = [
        record | {"record_id": record_id} for record_id, record in enumerate(records)
    ]
    repaired_df = repair_records(
        create_archive_df(spark, "bus_positions", records_with_ids)
    )

    expected = [VALID_RECORD | {"repairs": repairs} for _, repairs in REPAIRABLE_CASES]
    expected += [VALID_RECORD | case | {"repairs": ""} for case in UNCHANGED_CASES]
    columns = ["latitude", "longitude", "datahora", "linha", "sentido", "repairs"]
    assert_rows(
        repaired_df.select("record_id", *columns),
        [
            (record_id, *(record[name] for name in columns))
            for record_id, record in enumerate(expected)
        ],
    )
