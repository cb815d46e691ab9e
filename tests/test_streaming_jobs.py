"""Streaming jobs match their batch results regardless of input order or failures."""

import json
import time
from datetime import timedelta
from functools import partial, reduce
from pathlib import Path

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from steerline.functions.clock import DAY
from steerline.jobs import cross_checks
from steerline.sources.archive import read_table
from steerline.sources.inbox import Inbox, split_by_arrival
from steerline.storage.tables import AppendedTable, VersionedTable
from steerline.streaming.alarms import FeedAlarms
from steerline.streaming.current import LastPositions, LivePositions, log_and_records
from steerline.streaming.ingest import (
    FileBatchAssigner,
    SnapshotConverter,
    SnapshotLoader,
)
from steerline.streaming.records import FixDeduplicator
from steerline.streaming.runs import (
    LineHistory,
    SpeedingEpisodes,
    StationVisits,
    VehicleSessions,
)
from steerline.streaming.steering import (
    ChoiceHistory,
    ChoiceMatches,
    SteeredFilter,
    union_choices_and_positions,
)
from steerline.streaming.windows import LineWindows, SlidingSpeed
from tests.support import (
    create_archive_df,
    assert_matches_sql,
    assert_rows,
    run_in_parallel,
    collect_rows,
    table,
    utc,
)

NOON = utc("2025-03-16 12:00:00")


class SimulatedCrash(Exception):
    """Raised to simulate a failure immediately after a write."""


def process_batch_with_crashes(job, batch_df, batch_id: int) -> None:
    """Process a batch, crashing once after the first write to each table, then replay it to exercise idempotency."""
    crashed_tables = set()

    def crash_once_after(write_fn, name: str):
        def wrapper(*args, **kwargs):
            result = write_fn(*args, **kwargs)
            if name not in crashed_tables:
                crashed_tables.add(name)
                raise SimulatedCrash
            return result

        return wrapper

    stores = {
        name: store
        for name, store in vars(job).items()
        if isinstance(store, (VersionedTable, AppendedTable))
    }
    for name, store in stores.items():
        for method in (
            ("replace", "patch") if isinstance(store, VersionedTable) else ("append",)
        ):
            if hasattr(store, method):
                setattr(
                    store,
                    method,
                    crash_once_after(
                        partial(getattr(type(store), method), store), name
                    ),
                )
    for _ in range(len(stores) + 2):
        try:
            job.absorb(batch_df.select(*job.columns), batch_id)
        except SimulatedCrash:
            continue
    assert crashed_tables == stores.keys()


def make_out_of_order_batches(df, key_col: str, time_col: str) -> list:
    """Split rows into four batches: a hash-sampled half, the rest of the first day, an empty one, and the remainder."""
    in_first_batch = F.pmod(F.xxhash64(key_col), F.lit(2)) == 0
    before_cutoff = F.col(time_col) < utc("2025-03-12 00:30:00")
    return [
        df.filter(in_first_batch),
        df.filter(~in_first_batch & before_cutoff),
        df.limit(0),
        df.filter(~in_first_batch & ~before_cutoff),
    ]


CASES = (
    "last_position_upsert",
    "live_positions",
    "stream_line_windows",
    "stream_sliding_speed",
    "stream_station_visits",
    "stream_speeding_episodes",
    "stream_vehicle_sessions",
    "vehicle_line_history",
    "stream_choice_matches",
    "stream_distinct_fixes",
    "file_per_batch",
)


@pytest.fixture(scope="module")
def outcomes(spark, awkward_archive, tmp_path_factory):
    read = partial(read_table, spark, awkward_archive)
    position_batches = make_out_of_order_batches(
        read("bus_positions"), "record_id", "captured_at"
    )
    choice_batches = make_out_of_order_batches(
        read("line_choices"), "choice_id", "chosen_at"
    )
    log_batches = make_out_of_order_batches(
        read("snapshot_log"), "snapshot_id", "captured_at"
    )[::-1]
    combined_batches = [
        union_choices_and_positions(*pair)
        for pair in zip(
            [*choice_batches[::-1], read("line_choices")],
            [*position_batches, position_batches[2]],
        )
    ]
    cases = {
        "last_position_upsert": (LastPositions, position_batches),
        "live_positions": (
            partial(LivePositions, buckets=2),
            list(map(log_and_records, log_batches, position_batches)),
        ),
        "stream_line_windows": (LineWindows, position_batches),
        "stream_sliding_speed": (SlidingSpeed, position_batches),
        "stream_station_visits": (
            partial(StationVisits, stations=read("stations")),
            position_batches,
        ),
        "stream_speeding_episodes": (SpeedingEpisodes, position_batches),
        "stream_vehicle_sessions": (VehicleSessions, position_batches),
        "vehicle_line_history": (LineHistory, position_batches),
        "stream_choice_matches": (ChoiceMatches, combined_batches),
        "stream_distinct_fixes": (
            FixDeduplicator,
            split_by_arrival(read("bus_positions"), "record_id", 3),
        ),
        "file_per_batch": (
            FileBatchAssigner,
            split_by_arrival(read("csv_files"), "modified_at", 3),
        ),
    }

    def run_case(name: str, root: str) -> None:
        make_job, batches = cases[name]
        for batch_id, batch_df in enumerate(batches):
            job = make_job(spark, root)
            if batch_id == 1:
                process_batch_with_crashes(job, batch_df, batch_id)
            else:
                job.absorb(batch_df.select(*job.columns), batch_id)
        assert_matches_sql(
            job.result(), awkward_archive, cross_checks.load_job_sql(name)
        )

    return run_in_parallel(
        {
            name: partial(run_case, name, str(tmp_path_factory.mktemp(name)))
            for name in CASES
        }
    )


@pytest.mark.parametrize("name", CASES)
def test_result_is_unaffected_by_late_rows_crashes_and_replayed_batches(outcomes, name):
    outcomes[name].result()


def sightings(spark, minutes: list[int]):
    """Create positions at the given minutes after noon for one bus that changes line every 100 minutes."""
    rows = [
        {
            "record_id": minute,
            "captured_at": NOON + timedelta(minutes=minute),
            "codigo": "bus",
            "linha": "AB"[minute // 100 % 2],
        }
        for minute in minutes
    ]
    return create_archive_df(spark, "bus_positions", rows)


def test_late_rows_extend_and_merge_session_spanning_multiple_periods(spark, tmp_path):
    job = VehicleSessions(spark, str(tmp_path))
    minutes = list(range(0, 300, 5))
    for batch_id, batch in enumerate(
        [[m for m in minutes if m != 60], [300, 400], [60]]
    ):
        job.absorb(sightings(spark, batch).select(*job.columns), batch_id)
    assert_rows(
        job.result().select("n_records", "state"), [(61, "resumed"), (1, "open")]
    )


@pytest.mark.parametrize(
    "make_job, columns, expected",
    [
        (VehicleSessions, ["n_records", "n_lines"], [(84, 2)]),
        (
            LineHistory,
            ["period_no", "n_sightings"],
            [(1, 20), (2, 20), (3, 20), (4, 20), (5, 4)],
        ),
    ],
)
def test_extending_run_does_not_read_old_partitions(
    spark, tmp_path, make_job, columns, expected
):
    job = make_job(spark, str(tmp_path))
    for batch_id, minutes in enumerate([range(0, 300, 5), range(300, 360, 5)]):
        job.absorb(sightings(spark, minutes).select(*job.columns), batch_id)
    for partitioned_table in (job.observations, job.pieces):
        for folder in partitioned_table.folders(partitioned_table.partitions()[:4]):
            for file in Path(folder).glob("*.parquet"):
                file.write_text("made unreadable for this test")
    job.absorb(sightings(spark, range(360, 420, 5)).select(*job.columns), 2)
    assert_rows(job.result().select(*columns), expected)


def test_records_with_skewed_or_null_timestamps_are_quarantined_intact(
    spark, tmp_path, awkward_archive
):
    positions_df = read_table(spark, awkward_archive, "bus_positions")
    job = LineWindows(spark, str(tmp_path), period_s=DAY)
    job.absorb(positions_df, 0)
    assert_matches_sql(
        job.set_aside.read(),
        awkward_archive,
        "SELECT * FROM bus_positions WHERE coalesce(abs(datahora::HUGEINT * 1000 - epoch_us(captured_at)) > 6e8, true)",
    )


def make_json_file_row(
    file_id: int, name: str, minute: int, body: str | list[str], feed: int = 1
) -> tuple:
    text = (
        body
        if isinstance(body, str)
        else json.dumps({"veiculos": [{"codigo": code} for code in body]})
    )
    return file_id, feed, name, NOON.replace(minute=minute), text


# Synthetic input files; one is deliberately truncated.
FIRST_RUN_FILES = [
    make_json_file_row(2, "brt_20250316120000.json", 1, ["second delivery"]),
    make_json_file_row(3, "brt_20250316120000.json", 0, ["a", "a"]),
    make_json_file_row(4, "brt_20250316120000.json", 0, ["other feed"], feed=2),
    make_json_file_row(5, "test.json", 0, '{"veiculos": [{"cod'),
]
SECOND_RUN_FILES = [
    make_json_file_row(6, "test.json", 5, ["too late"]),
    make_json_file_row(7, "brt_20250317000000.json", 5, ["b"]),
]


def test_interrupted_load_does_not_duplicate_snapshots(spark, tmp_path):
    loader = SnapshotLoader(spark, str(tmp_path))
    for batch_id, files in enumerate([FIRST_RUN_FILES, SECOND_RUN_FILES]):
        process_batch_with_crashes(
            loader, create_archive_df(spark, "json_files", files), batch_id
        )
    assert_rows(
        loader.archive.read().select("codigo"),
        [("a",), ("a",), ("other feed",), ("b",)],
    )
    assert_rows(
        loader.result().select("file_id", "n_deliveries", "n_records"),
        [(3, 2, 2), (4, 1, 1), (5, 2, 0), (7, 1, 1)],
    )


@pytest.mark.parametrize("file_per_snapshot", [False, True])
def test_converter_supports_snapshot_lookup_and_quarantines_malformed_files(
    spark, tmp_path, file_per_snapshot
):
    converter = SnapshotConverter(spark, str(tmp_path), file_per_snapshot)
    converter.play_back(
        [
            create_archive_df(spark, "json_files", files)
            for files in (FIRST_RUN_FILES, SECOND_RUN_FILES, FIRST_RUN_FILES)
        ]
    )
    assert converter.result().count() == 4
    assert_rows(
        converter.snapshot(1, "brt_20250316120000").select("record_no", "codigo"),
        [(1, "a"), (2, "a")],
    )
    assert_rows(
        converter.broken.read().select("file_id", "body"), [(5, '{"veiculos": [{"cod')]
    )


def test_line_choice_applies_only_to_subsequent_rows_of_its_feed(spark, tmp_path):
    step = SteeredFilter(spark, str(tmp_path / "step"), default_line="61")
    schema = "record_id bigint, feed_id bigint, arrived_at timestamp, codigo string, linha string, latitude double, "
    schema += "longitude double, sentido string, velocidade double, trajeto string"
    inbox = Inbox(spark, str(tmp_path / "inbox"), schema)
    record_ids = iter(range(100))

    def deliver_and_process(minute: int) -> None:
        rows = [
            (next(record_ids), feed, NOON.replace(minute=minute), str(minute), line)
            for feed in (1, 2)
            for line in ("61", "it's")
        ]
        inbox.deliver(table(spark, schema, rows))
        query.processAllAvailable()

    query = step.start(inbox.stream(), "20 milliseconds")
    deliver_and_process(0)
    step.choose(1, "it's", at=NOON.replace(minute=1))
    deliver_and_process(1)
    query.stop()
    filtered_df = step.result().select(
        "feed_id", "codigo", "linha", F.col("choice_id").isNotNull()
    )
    assert_rows(
        filtered_df,
        [
            (1, "0", "61", False),
            (2, "0", "61", False),
            (1, "1", "it's", True),
            (2, "1", "61", False),
        ],
    )


def test_empty_snapshot_clears_its_feed_and_supersedes_older_snapshots(spark, tmp_path):
    records = [
        {"record_id": number, "snapshot_id": number, "codigo": f"bus {number}"}
        for number in (1, 2, 4)
    ]
    job = LivePositions(spark, str(tmp_path))

    def process_snapshots(batch_id: int, *snapshots: tuple[int, int, int]) -> list:
        log_rows = [
            {
                "snapshot_id": snapshot_id,
                "feed_id": feed,
                "captured_at": NOON.replace(minute=minute),
            }
            for snapshot_id, feed, minute in snapshots
        ]
        positions_df = create_archive_df(
            spark, "bus_positions", [] if batch_id else records
        )
        job.absorb(
            log_and_records(
                create_archive_df(spark, "snapshot_log", log_rows), positions_df
            ),
            batch_id,
        )
        return sorted(collect_rows(job.result().select("codigo")))

    assert process_snapshots(0, (1, 1, 0), (2, 2, 0)) == [("bus 1",), ("bus 2",)]
    other_feed_folders = job.table.folders([2])
    assert (
        process_snapshots(1, (3, 1, 9))
        == process_snapshots(2, (4, 1, 5))
        == [("bus 2",)]
    )
    assert job.table.folders([2]) == other_feed_folders


def test_live_positions_include_records_arriving_after_their_log_entry(spark, tmp_path):
    job = LivePositions(spark, str(tmp_path))
    log_df = create_archive_df(
        spark, "snapshot_log", [{"snapshot_id": 1, "feed_id": 1, "captured_at": NOON}]
    )
    for batch_id, id_pairs in enumerate([[], [(1, 1)], [(2, 1), (3, 9)]]):
        records = [
            {"record_id": record_id, "snapshot_id": snapshot_id}
            for record_id, snapshot_id in id_pairs
        ]
        batch_log_df = log_df.limit(0) if batch_id else log_df
        job.absorb(
            log_and_records(
                batch_log_df, create_archive_df(spark, "bus_positions", records)
            ),
            batch_id,
        )
    assert_rows(job.result().select("record_id", "feed_id"), [(1, 1), (2, 1)])


def test_live_positions_evict_records_of_superseded_snapshots(spark, tmp_path):
    job = LivePositions(spark, str(tmp_path))
    file_counts = []
    for number in range(5):
        log_entry = {
            "snapshot_id": number,
            "feed_id": 1,
            "captured_at": NOON.replace(minute=number),
        }
        positions_df = create_archive_df(
            spark,
            "bus_positions",
            [{"record_id": number + 1, "snapshot_id": number + 1}],
        )
        job.absorb(
            log_and_records(
                create_archive_df(spark, "snapshot_log", [log_entry]), positions_df
            ),
            number,
        )
        file_counts.append(
            len(job.table.read().inputFiles() + job.snapshots.read().inputFiles())
        )
    assert len(set(file_counts[1:])) == 1
    assert_rows(job.result().select("record_id"), [(4,)])
    assert_rows(job.snapshots.read().select("record_id").dropna(), [(5,)])


def test_daily_partitions_carry_forward_active_choices_including_late_arrivals(
    spark, tmp_path
):
    history = ChoiceHistory(spark, str(tmp_path))
    today = int(NOON.timestamp()) // DAY

    def add_choices(*choices: tuple[int, int, int]) -> None:
        rows = [
            (choice_id, feed, NOON + timedelta(days=day), "A")
            for choice_id, feed, day in choices
        ]
        history.add(create_archive_df(spark, "line_choices", rows))

    def read_choice_ids(day: int) -> list[int]:
        choices_df = history.during(today + day, today + day)
        assert len(choices_df.inputFiles()) <= 1
        return sorted(row.choice_id for row in choices_df.collect())

    assert read_choice_ids(0) == []
    add_choices((1, 1, 0), (2, 1, 0), (3, 2, 2), (4, 1, 6))
    add_choices((5, 2, 9))
    add_choices((6, 3, 1), (7, 2, 4), (4, 1, 6))
    assert [read_choice_ids(day) for day in (-1, 0, 3, 6, 30)] == [
        [],
        [1, 2],
        [2, 3, 6],
        [2, 4, 6, 7],
        [4, 5, 6, 7],
    ]


def create_polls_df(spark, *polls: tuple[int | None, float, str | None]):
    rows = [
        (feed, NOON + timedelta(minutes=minutes), message)
        for feed, minutes, message in polls
    ]
    return table(spark, "feed_id bigint, arrived_at timestamp, message string", rows)


def test_alarm_fires_once_while_feed_is_still_silent(spark, tmp_path):
    alarms = FeedAlarms(spark, str(tmp_path))
    alarms.absorb(
        create_polls_df(
            spark, (1, 0, None), (1, 5.9, None), (2, 6, None), (2, 11.9, "down")
        ),
        0,
    )
    assert alarms.result().isEmpty()
    alarms.absorb(create_polls_df(spark, (1, 12, "down")), 1)
    first_alarm = (1, NOON, NOON + timedelta(minutes=5.9), 2)
    assert_rows(alarms.result().drop("silent_since"), [first_alarm])
    process_batch_with_crashes(
        alarms, create_polls_df(spark, (1, 13, None), (1, 14, None)), 2
    )
    second_alarm = (2, NOON + timedelta(minutes=6), NOON + timedelta(minutes=6), 1)
    assert_rows(alarms.result().drop("silent_since"), [first_alarm, second_alarm])


def test_feed_with_only_errors_raises_one_alarm(spark, tmp_path):
    alarms = FeedAlarms(spark, str(tmp_path))
    for batch_id, minutes in enumerate([range(4), range(4, 30), range(30, 60)]):
        polls = [
            (feed, minute, message)
            for minute in minutes
            for feed, message in ((1, None), (2, "down"))
        ]
        alarms.absorb(create_polls_df(spark, *polls), batch_id)
    assert_rows(alarms.result(), [(2, NOON, None, None, 0)])


def test_wall_clock_timeout_raises_alarm_when_the_only_feed_stops(spark, tmp_path):
    alarms = FeedAlarms(spark, str(tmp_path))
    polls_df = create_polls_df(spark, (1, 0, None))
    inbox = Inbox(spark, str(tmp_path / "log"), polls_df.schema)
    inbox.deliver(polls_df)
    query = alarms.watch(inbox.stream(), "200 milliseconds")
    deadline = time.monotonic() + 120
    while alarms.result().isEmpty() and time.monotonic() < deadline:
        query.awaitTermination(0.5)
    query.stop()
    assert_rows(alarms.result(), [(1, NOON, NOON, NOON, 1)])


@pytest.mark.parametrize("make_job", [VehicleSessions, LineHistory])
def test_late_row_rewrites_only_the_affected_vehicle(spark, tmp_path, make_job):
    def create_positions_df(vehicles, minutes):
        rows = [
            {
                "record_id": minute,
                "captured_at": NOON + timedelta(minutes=minute),
                "codigo": f"bus {vehicle}",
            }
            | {"linha": "AB"[minute % 2]}
            for vehicle in vehicles
            for minute in minutes
        ]
        return create_archive_df(spark, "bus_positions", rows).select(*make_job.columns)

    batches = [
        create_positions_df(range(9), [m for m in range(0, 240, 4) if m != 60]),
        create_positions_df([3], [61]),
        create_positions_df([3, 4], [60, 300]),
    ]
    job = make_job(spark, str(tmp_path / "patched"))
    single_batch_job = make_job(spark, str(tmp_path / "at-once"))
    job.absorb(batches[0], 0)
    folders_before = {*job.pieces.folders(), *job.runs.folders()}
    process_batch_with_crashes(job, batches[1], 1)
    folders_after = {*job.pieces.folders(), *job.runs.folders()}
    assert folders_before < folders_after
    written_df = spark.read.schema("codigo string").parquet(
        *folders_after - folders_before, recursiveFileLookup=True
    )
    assert_rows(written_df.distinct(), [("bus 3",)])
    job.absorb(batches[2], 2)
    single_batch_job.absorb(reduce(DataFrame.union, batches), 0)
    assert_rows(job.result(), single_batch_job.result())
