"""A small archive of edge cases for every job. All data is synthetic, including the malformed files."""

import json
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from steerline.schema import MAP_FIELDS, POSITION_FIELDS
from steerline.sources.archive import SCHEMAS

NAN, INF = float("nan"), float("inf")
START = datetime(2025, 3, 11, 23, 20, tzinfo=UTC)

LINES = ["BRTLAGO"] * 6 + ["417A1"] * 3 + ["61", "061", "3E1"]
MALFORMED_LINES = [
    None,
    "",
    "  ",
    "brtlago",
    "BRTLAGO ",
    "x' or 'a'='a",
    "a/b=c%20",
    "é" * 300,
]
NAMES = [
    "417A1 - PRAÇA A X VILA B",
    "417a1 –  praça a x vila b ",
    'A - "B", C\\ X D - E X F',
    "first\r\nsecond\nthird\r",
    "#no ends",
    "",
    None,
]

# One city lies on the 180th meridian and one next to the North Pole.
CITIES = [(-20.3, -41.5), (10.0, 179.998), (89.995, 20.0)]
BAD_COORDINATES = [
    (0.0, 0.0),
    (None, -41.5),
    (NAN, NAN),
    (-203.0, -41.5),
    (-41.5, -20.3),
    (0.0, 5.0),
    (90.0, -180.0),
]


def _station_coordinates(city: int, station_index: int) -> tuple[float, float]:
    latitude, longitude = CITIES[city]
    return (
        latitude - 0.0007 * station_index,
        (longitude + 0.0023 * station_index + 180) % 360 - 180,
    )


def _generate_polls(rng: random.Random) -> list[dict]:
    """Generate polls for three feeds spanning two midnights, with gaps at and just above each threshold."""
    polls = []
    for feed_id in (1, 2, 3):
        captured_at = START
        for poll_index in range(70):
            captured_at += timedelta(
                seconds=rng.choice(
                    [60] * 12 + [0, 90, 90.000001, 120, 300, 300.001, 4000]
                )
            )
            captured_at += timedelta(hours=22) if poll_index == 45 else timedelta()
            failed = rng.random() < 0.12 or (feed_id == 2 and poll_index in (0, 1, 69))
            for _ in range(2 if rng.random() < 0.08 else 1):
                polls.append(
                    {
                        "feed_id": feed_id,
                        "file_name": f"brt_{captured_at:%Y%m%d%H%M%S}.json",
                        "captured_at": captured_at,
                        "arrived_at": captured_at
                        + timedelta(
                            seconds=rng.choice([0, 2, 2, 2, 60, 60.5, 900, 7200, -1.5])
                        ),
                        "message": rng.choice(["down", "Down", ""]) if failed else None,
                    }
                )
    polls.append(
        {
            "feed_id": 4,
            "file_name": "x",
            "captured_at": START,
            "arrived_at": START,
            "message": "down",
        }
    )
    polls.sort(key=lambda poll: poll["arrived_at"])
    return [
        {"snapshot_id": snapshot_id, **poll}
        for snapshot_id, poll in enumerate(polls, 1)
    ]


def _advance_bus(rng: random.Random, bus: dict, poll: dict) -> None:
    """Advance a bus along its route and generate a new GPS fix, unless its position is frozen."""
    bus["frozen"] = rng.random() < (0.85 if bus["frozen"] else 0.04)
    if bus["frozen"] and "fix" in bus:
        return
    if rng.random() < 0.7:
        bus["stop"] += bus["heading"]
    if bus["stop"] in (0, 7):
        bus["heading"] = 1 if bus["stop"] == 0 else -1
    if rng.random() < 0.05:
        bus["linha"] = rng.choice(LINES)
    latitude, longitude = _station_coordinates(poll["feed_id"] - 1, bus["stop"])
    position = (
        latitude + rng.choice([0, 0, 0.0001, 0.0003, 0.0013, -0.004]),
        longitude,
    )
    poll_ms = int(poll["captured_at"].timestamp() * 1000)
    age_ms = rng.choice(
        [0, 0, 1, 20_000, 20_000, 20_000, 33_333] * 4
        + [600_000, 600_001, 3_600_000, 3_600_001, -3_600_000]
    )
    bus["fix"] = {
        **dict(
            zip(
                ("latitude", "longitude"),
                rng.choice(BAD_COORDINATES) if rng.random() < 0.06 else position,
            )
        ),
        "velocidade": rng.choice(
            [0.0, 0.0, 0.0, 12.345, 2.675, 60.0, 61.5, 75.0, 80.0, 150.0] * 3
            + [None, NAN, -1.0, 255.0]
        ),
        "datahora": rng.choice(
            [poll_ms - age_ms] * 60
            + [None, 0, -1500, 10**18, -(2**63), 2**63 - 1, -62135596800000]
        ),
    }


def _generate_positions(rng: random.Random, polls: list[dict]) -> list[dict]:
    fleets = {
        feed_id: [
            {
                "codigo": code,
                "stop": rng.randrange(1, 7),
                "heading": 1,
                "frozen": False,
                "linha": rng.choice(LINES),
            }
            for code in (
                f"{feed_id}1",
                f"0{feed_id}1",
                f"{feed_id}2",
                f"R{feed_id}",
                "shared",
                None,
                "",
            )
        ]
        for feed_id in (1, 2, 3)
    }
    snapshots = {}
    for poll in sorted(polls, key=lambda poll: poll["captured_at"]):
        if poll["message"] is not None or rng.random() < 0.05:
            continue
        snapshot_id = poll["snapshot_id"] + (10_000 if rng.random() < 0.04 else 0)
        for bus in fleets[poll["feed_id"]]:
            for _ in range(rng.choice([0] + [1] * 12 + [2])):
                _advance_bus(rng, bus, poll)
                record = {
                    "snapshot_id": snapshot_id,
                    "feed_id": poll["feed_id"],
                    "captured_at": poll["captured_at"],
                    "codigo": bus["codigo"],
                    "id_migracao_trajeto": rng.choice(
                        [float(poll["feed_id"])] * 12 + [0.0, 9.0, None, NAN, INF]
                    ),
                    "linha": (
                        rng.choice(MALFORMED_LINES)
                        if rng.random() < 0.05
                        else bus["linha"]
                    ),
                    "sentido": rng.choice(
                        ["ida" if bus["heading"] > 0 else "volta"] * 30
                        + [None, "IDA", ""]
                    ),
                    "trajeto": rng.choice(NAMES),
                    **bus["fix"],
                }
                snapshots.setdefault(poll["snapshot_id"], []).append(record)
    records = [
        record for snapshot in sorted(snapshots) for record in snapshots[snapshot]
    ]
    records_with_ids = [
        {"record_id": record_id, **record} for record_id, record in enumerate(records)
    ]
    rng.shuffle(records_with_ids)
    return records_with_ids


def _generate_json_record(rng: random.Random) -> str:
    numeric_values = [
        "-20.5",
        '"-20.5"',
        "1e1",
        '"+.5"',
        '"5."',
        '"12,5"',
        '"12D"',
        '" 1"',
        '"NaN"',
        '""',
        "null",
        "true",
        "[1]",
    ]
    field_values = {
        "codigo": ['"007"', "42", "null", '""', "true"],
        "linha": ['"BRTLAGO"'] * 5
        + ['"BRT\\u004cAGO"', '"brtlago"', "61", '"061"', "null"],
        "sentido": ['"ida"', '" volta "', "false"],
        "trajeto": [json.dumps(name) for name in NAMES] + ['{"a":[1,null]}'],
        "datahora": [
            "1742034394999",
            '"1742034394000"',
            "1.742034394E12",
            "-1500",
            '"-0.9"',
            "1e18",
            "1e19",
            '"x"',
            "null",
        ],
        **{
            name: numeric_values
            for name in ("latitude", "longitude", "velocidade", "id_migracao_trajeto")
        },
        "Linha": ['"BRTLAGO"'],
        "extra": ['{"linha":"BRTLAGO"}', "null"],
    }
    pairs = [
        f'"{name}" :{rng.choice(options)}'
        for name, options in field_values.items()
        if rng.random() < 0.85
    ]
    rng.shuffle(pairs)
    return "{" + ",\n".join(pairs) + "}"


def _generate_json_body(rng: random.Random) -> str:
    non_objects = (
        ["5", "null", '"text"', "[]", json.dumps('{"linha":"BRTLAGO"}')]
        if rng.random() < 0.3
        else []
    )
    items = [
        _generate_json_record(rng) for _ in range(rng.randrange(1, 5))
    ] + non_objects
    rng.shuffle(items)
    vehicles = f'"veiculos": [{", ".join(items)}]'
    valid_bodies = [f"{{{vehicles}}}"] * 12 + [
        f' \n{{"Message": "partial", {vehicles}}}\n',
        f'{{{vehicles}, "Message": 5}}',
        '{"veiculos": []}',
    ]
    error_bodies = [
        '{"Message": "no \\"data\\""}',
        "{}",
        '{"veiculos": null}',
        '{"veiculos": "x", "Message": ""}',
        '{"veiculos": {}}',
    ]
    malformed_bodies = [
        "",
        " ",
        "null",
        "<html>",
        f"{{{vehicles}}}"[:-5],
        f"{{{vehicles}}} x",
        f"[{{{vehicles}}}]",
        "{}{}",
        "{},{}",
        "{'veiculos': []}",
    ]
    return rng.choice(
        [
            *valid_bodies,
            *valid_bodies,
            *error_bodies,
            *malformed_bodies,
            '{"Veiculos": [{}]}',
        ]
    )


def _generate_csv_body(rng: random.Random) -> str:
    columns = list(POSITION_FIELDS)
    header = rng.choice(
        [columns] * 6
        + [columns[::-1], columns[:-1], [*columns, "lotacao", "", "linha"], ["linha"]]
    )
    numeric_values = ["-20.5"] * 12 + ["7", "1e3", "", "n/d", "12D", " 1"]
    field_values = {
        "codigo": ["007", "42", "9223372036854775808", ""],
        "linha": ["BRTLAGO"] * 4 + ["417A1"] * 3 + ["BRTLAGO ", '"BRTLAGO"', "3E1", ""],
        "sentido": ["ida", "volta", ""],
        "trajeto": ["A X B"] * 8 + ['say "hi"\\', "A, B", "A\nB", "A\rB", " é "],
        "datahora": [
            "1742034394999",
            "1.742034394E12",
            "null",
            "",
            "-1500",
            "1e18",
            "1e30",
            "-62135596800000",
        ],
        "lotacao": ["3", "-4", ""],
    }
    lines = [",".join(header)]
    for _ in range(rng.randrange(0, 7)):
        fields = [rng.choice(field_values.get(name, numeric_values)) for name in header]
        lines.append(
            rng.choice([",".join(fields)] * 10 + [",".join(fields[:4]), "", lines[0]])
        )
    newline = rng.choice(["\n", "\r\n"])
    return (
        ""
        if rng.random() < 0.04
        else newline.join(lines) + rng.choice([newline, newline, ""])
    )


def _generate_result_body(rng: random.Random) -> str:
    columns = list(MAP_FIELDS)
    header = rng.choice(
        [columns] * 5 + [columns[::-1], columns[:4], [*columns, "other", "linha"]]
    )
    field_values = {
        "codigo": ["007", "", '""'],
        "linha": ["BRTLAGO"] * 3 + ["417A1", '"BRTLAGO"', "61", "061"],
        "sentido": ["ida", " volta ", ""],
        "trajeto": ["A X B", '"A, ""B"" \\"', '""""', '"cut off', '"a,b,,"', "é\\"],
    }
    numeric_values = ["-20.5", "2.675", "1e1", "0.005", "", "n/d", '"3"']
    lines = [
        ",".join(rng.choice(field_values.get(name, numeric_values)) for name in header)
        for _ in range(rng.randrange(0, 6))
    ]
    return "\n".join([",".join(header), *lines, rng.choice(["", "", "\n", "1,2"])])


def _files(
    rng: random.Random, start: datetime, generate_body, extensions: list[str]
) -> list[dict]:
    files = []
    for file_id in rng.sample(range(1000), 150):
        stem = rng.choice(
            [f"brt_202503161{rng.randrange(3)}{rng.randrange(12):02d}00"] * 12
            + ["brt_20250230100000", "brt_20250316235960", "t"]
        )
        files.append(
            {
                "file_id": file_id,
                "feed_id": rng.choice([1, 1, 1, 2, 3, 5, 6, 7]),
                "file_name": stem + rng.choice(extensions),
                "modified_at": start + timedelta(minutes=20 * rng.randrange(10)),
                "body": generate_body(rng),
            }
        )
    return files


def _generate_choices(rng: random.Random, polls: list[dict]) -> list[dict]:
    choices = []
    for choice_id in rng.sample(range(500), 60):
        poll = rng.choice([poll for poll in polls if poll["feed_id"] != 3])
        chosen_at = poll[rng.choice(["arrived_at", "captured_at"])] + timedelta(
            seconds=rng.choice([0, 0, 60, -60, 60.000001, 7])
        )
        choice = {
            "choice_id": choice_id,
            "feed_id": poll["feed_id"],
            "chosen_at": chosen_at,
            "linha": rng.choice(LINES + MALFORMED_LINES),
        }
        choices += [choice] * rng.choice([1, 1, 1, 2])
    return [*choices, choices[0] | {"choice_id": 500, "linha": "417A1"}]


def _generate_routes() -> list[dict]:
    def build_shape(city: int, station_indices: list[int]) -> list[dict]:
        return [
            dict(zip(("latitude", "longitude"), _station_coordinates(city, index)))
            for index in station_indices
        ]

    shape_with_nulls = [
        *build_shape(0, [0, 3, 3]),
        {"latitude": None, "longitude": 1.0},
        None,
        *build_shape(0, [7]),
    ]
    rows = [
        (1.0, "BRTLAGO", shape_with_nulls),
        (1.0, "BRTLAGO", shape_with_nulls),
        (1.0, "417A1", build_shape(0, [9, 12])),
        (2.0, None, build_shape(1, [1, 7])),
        (3.0, "61", build_shape(2, [2, 2])),
        (3.0, "061", None),
        (9.0, "3E1", build_shape(0, [1])),
        (0.0, "", []),
    ]
    return [
        {"id_migracao_trajeto": route, "linha": line, "sentido": "ida", "shape": shape}
        for route, line, shape in rows
    ]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate the rows of every archive table, keyed by table name."""
    rng = random.Random(seed)
    polls = _generate_polls(rng)
    station_locations = (
        [
            _station_coordinates(city, index)
            for city in range(3)
            for index in (0, 1, 2, 2, 3, 4, 5, 7)
        ]
        + BAD_COORDINATES[:3]
        + [(45.0, 90.0)]
    )
    start = datetime(2025, 3, 16, 10, tzinfo=UTC)
    result_files = _files(
        rng,
        start + timedelta(hours=13),
        _generate_result_body,
        [".csv"] * 6 + [".CSV", ".csv.crc"],
    )
    return {
        "snapshot_log": polls,
        "bus_positions": _generate_positions(rng, polls),
        "json_files": _files(
            rng, start, _generate_json_body, [".json"] * 12 + [".JSON", ".json.tmp"]
        ),
        "csv_files": _files(rng, start, _generate_csv_body, [".csv"]),
        "result_files": [
            file | {"batch_id": rng.choice([None, *range(9)])} for file in result_files
        ],
        "line_choices": _generate_choices(rng, polls),
        "line_menu": [
            {"entry_id": 9 - index, "linha": line}
            for index, line in enumerate(["61", "BRTLAGO", "61", "gone", ""])
        ],
        "stations": [
            {
                "station_id": 100 - index,
                "nome": None,
                "latitude": latitude,
                "longitude": longitude,
            }
            for index, (latitude, longitude) in enumerate(station_locations)
        ],
        "routes": _generate_routes(),
    }


def write_tables(output_dir: Path, tables: dict[str, list[dict]]) -> None:
    """Write each archive table as Parquet; omitted tables are written empty. Requires an active Spark session."""
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), schema),
            output_dir / f"{name}.parquet",
            row_group_size=400,
        )


def write_edge_case_archive(output_dir: Path, seed: int = 1) -> None:
    """Generate and write the full edge-case archive."""
    write_tables(output_dir, generate_edge_case_tables(seed))
