"""Three synthetic bus lines with ground-truth paths, speeds and anomalies for model evaluation."""

import math
import random
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timedelta

import numpy as np

from tests.support import utc

HELD_OUT_FROM = utc("2025-03-13 00:00:00")
ORIGIN = (-20.3, -41.5)
METRES_PER_DEGREE = 111_195

# Vertices of each line's outbound route, in metres east and north of the origin. A and C overlap on the first segment.
CORNERS = {
    "A": [(0, 0), (4000, 0), (4000, 3000)],
    "B": [(0, -600), (0, -3600), (3000, -6600)],
    "C": [(0, 0), (2000, 0), (2000, 4500)],
}
ROUTE_IDS = {
    (line, direction): 10.0 * line_number + direction_index
    for line_number, line in enumerate(CORNERS, 1)
    for direction_index, direction in enumerate(("ida", "volta"))
}

# Anomalies injected on the held-out day, keyed by (vehicle, trip).
INJECTED_ANOMALIES = {("A0", 3): "detour", ("B1", 4): "slow", ("C2", 5): "wrong_id"}


@dataclass(frozen=True)
class Fix:
    """A GPS record with its ground-truth route, progress and anomaly label."""

    record: dict
    route_id: float
    progress_m: float
    mishap: str | None


def route_corners(line: str, direction: str) -> np.ndarray:
    """Return a route's vertices in travel order."""
    return np.array(CORNERS[line], float)[:: 1 if direction == "ida" else -1]


def _corner_distances(corners: np.ndarray) -> np.ndarray:
    return np.append(0, np.cumsum(np.linalg.norm(np.diff(corners, axis=0), axis=1)))


def line_length_m(line: str) -> float:
    """Return a line's length in metres."""
    return float(_corner_distances(route_corners(line, "ida"))[-1])


def position_at(line: str, direction: str, progress_m: float) -> np.ndarray:
    """Interpolate the (east, north) position in metres at distance ``progress_m`` along a route."""
    corners = route_corners(line, direction)
    return np.array(
        [np.interp(progress_m, _corner_distances(corners), axis) for axis in corners.T]
    )


def to_degrees(position) -> dict:
    """Convert an (east, north) offset from the origin in metres to latitude and longitude."""
    return {
        "latitude": ORIGIN[0] + position[1] / METRES_PER_DEGREE,
        "longitude": ORIGIN[1]
        + position[0] / METRES_PER_DEGREE / math.cos(math.radians(ORIGIN[0])),
    }


def _simulate_shift(
    rng: random.Random, line: str, vehicle: str, start: datetime
) -> Iterator[tuple]:
    """Simulate three hours of round trips, with lower speeds near the city centre."""
    direction = "ida"
    trip = 0
    progress_m = rng.uniform(0, line_length_m(line))
    for tick in range(270):
        event_time = start + timedelta(seconds=40 * tick)
        anomaly = (
            INJECTED_ANOMALIES.get((vehicle, trip)) if start >= HELD_OUT_FROM else None
        )
        position = position_at(line, direction, progress_m)
        speed = (
            (18 if np.linalg.norm(position) < 2500 else 45)
            * rng.uniform(0.9, 1.1)
            / (2 if anomaly == "slow" else 1)
        )
        if anomaly == "detour" and not 1000 < progress_m < 2800:
            anomaly = None
        if (
            not anomaly
            and tick % 53 == 26
            and 800 < progress_m < line_length_m(line) - 800
        ):
            anomaly = "jump"
        offset_m = {"detour": (-700, 700), "jump": (9000, 9000)}.get(anomaly, (0, 0))
        reported_direction = (
            {"ida": "volta", "volta": "ida"}[direction]
            if anomaly == "wrong_id"
            else direction
        )
        record = {
            "captured_at": event_time + timedelta(seconds=5),
            "codigo": vehicle,
            "linha": line,
            "sentido": direction,
            "id_migracao_trajeto": ROUTE_IDS[line, reported_direction],
            "velocidade": speed,
            "datahora": int(event_time.timestamp() * 1000),
            **to_degrees(position + offset_m + (rng.gauss(0, 8), rng.gauss(0, 8))),
        }
        yield record, ROUTE_IDS[line, direction], progress_m, anomaly
        progress_m += speed / 3.6 * 40
        if progress_m >= line_length_m(line):
            direction = "volta" if direction == "ida" else "ida"
            trip = trip + 1
            progress_m = 0.0


def generate_ground_truth_fixes() -> list[Fix]:
    """Generate GPS fixes for four buses per line on the held-out day and the day before, in time order per bus."""
    rng = random.Random(7)
    simulated_steps = [
        step
        for line in CORNERS
        for bus_index in range(4)
        for day_offset in (-1, 0)
        for step in _simulate_shift(
            rng,
            line,
            f"{line}{bus_index}",
            HELD_OUT_FROM + timedelta(days=day_offset, hours=8),
        )
    ]
    return [
        Fix(record | {"record_id": i}, *ground_truth)
        for i, (record, *ground_truth) in enumerate(simulated_steps)
    ]


def build_dirty_records(fixes: list[Fix]) -> list[dict]:
    """Return the original records followed by duplicate and invalid records."""
    overrides = [
        {},
        {"codigo": None},
        {"latitude": math.nan},
        {"latitude": 0.0, "longitude": 0.0},
        {"datahora": 10**18},
    ]
    dirty_records = [
        fix.record | overrides[i % len(overrides)] for i, fix in enumerate(fixes[::17])
    ]
    records = [fix.record for fix in fixes]
    return records + [
        record | {"record_id": i}
        for i, record in enumerate(dirty_records, len(records))
    ]


def build_route_catalogue() -> list[dict]:
    """Return every route with its ground-truth shape, plus one duplicate and one route with a null shape."""
    routes = [
        {
            "id_migracao_trajeto": route_id,
            "linha": line,
            "sentido": direction,
            "shape": [to_degrees(corner) for corner in route_corners(line, direction)],
        }
        for (line, direction), route_id in ROUTE_IDS.items()
    ]
    return [
        *routes,
        routes[0],
        {"id_migracao_trajeto": 99.0, "linha": "A", "sentido": "ida", "shape": None},
    ]
