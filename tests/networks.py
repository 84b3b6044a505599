"""Complete network datasets for tests. All names, readings and faults are synthetic."""

import random
from datetime import datetime, timedelta

import numpy as np
import pandas as pd

from mainsight.functions.filling import METHODS
from tests.builders import INF, NAN, Tables, make_ts, make_config_rows

TOWN_START = datetime(2022, 6, 17)

# Per point gauge: (static pressure drop, loss coefficient on squared consumption).
TOWN_PIPES = {
    "p_mill": (12.0, 4e-4),
    "p_school": (20.0, 6e-4),
    "p_harbour": (8.0, 3e-4),
}
MILL_DRAW_LOSS = 5e-3


def make_town_readings(n_days: int = 14, noise: float = 0.5) -> pd.DataFrame:
    """Simulate a two-station town whose pressure drop from the first is quadratic in flow."""
    rng = np.random.default_rng(7)
    timestamps = pd.date_range(TOWN_START, periods=96 * n_days, freq="15min")
    n = len(timestamps)
    hours = (timestamps.hour + timestamps.minute / 60).to_numpy()
    consumption = 220 + 90 * np.sin((hours - 8) * np.pi / 12) + rng.normal(0, 8, n)
    mill_flow = np.where(
        rng.random(n) < 0.6, rng.uniform(30, 60, n), rng.uniform(0, 2, n)
    )
    east_flow = (consumption + mill_flow) * rng.uniform(0.5, 0.7, n)
    readings = pd.DataFrame(
        {
            "q_east": east_flow,
            "q_west": consumption + mill_flow - east_flow,
            "q_mill": mill_flow,
            "p_east": 400 + rng.normal(0, 3, n),
            "p_west": 380 + rng.normal(0, 3, n),
        },
        index=timestamps,
    )
    for gauge, (static_drop, loss_coeff) in TOWN_PIPES.items():
        readings[gauge] = (
            readings["p_east"]
            - static_drop
            - loss_coeff * consumption**2
            + rng.normal(0, noise, n)
        )
    readings["p_mill"] -= MILL_DRAW_LOSS * mill_flow**2 * (mill_flow > 10)
    return readings


def make_town_tables(readings: pd.DataFrame) -> Tables:
    """Build the town's tables. Point 1 is the metered mill, 2 the school and 3 the harbour."""
    return {
        "series_history": [
            (1, name, ts.to_pydatetime(), reading)
            for name in readings
            for ts, reading in readings[name].items()
        ],
        "signal_config": make_config_rows(
            ("QE", "q_east", "Flow", None, "town"),
            ("QW", "q_west", "Flow", None, "town"),
            ("QM", "q_mill", "Flow", "town"),
            *(
                (name.upper(), name, "Pressure")
                for name in ("p_east", "p_west", *TOWN_PIPES)
            ),
        ),
        "areas": [(1, 1, "town", "town_use")],
        "stations": [
            (1, 1, "east", 0, "p_east", ["q_east"]),
            (2, 1, "west", 1, "p_west", ["q_west"]),
        ],
        "pressure_points": [
            (1, 1, "mill", "p_mill", "q_mill", 10.0),
            (2, 1, "school", "p_school"),
            (3, 1, "harbour", "p_harbour", ""),
        ],
    }


_DIRTY_CONFIG = (
    ("F1", "in", "Flow", None, "up", None),
    ("F2", "link", "Flow", "up", "down", "time"),
    ("F2", "link", "Flow", "up", "down", "pad"),
    ("F3", "back", "flow", "down", "up", "nearest"),
    ("F4", "draw", "Flow", "up", None, "zero"),
    ("F5", "loop", "Flow", "down", "down", "Linear"),
    ("F6", "well", "Flow", "nowhere", "down", "bfill"),
    ("F7", "dead", "Flow", "down", "far", ""),
    ("F8", "ghost", "Flow", None, "far"),
    ("P1", "replaced", "Pressure"),
    ("P1", "pump", "Pressure", None, None, "slinear"),
    ("P2", "Pump", "Pressure", None, None, "index"),
    (
        "P3",
        "tap é",
        "Pressure",
        None,
        None,
        "values",
        "kPa",
        " ",
        'say "hi",\r\nthen \\ go',
    ),
    ("P4", "tap", "Pressure", None, None, "ffill"),
    ("P5", "tap", "Level", None, None, "backfill"),
    (None, "untagged", "Level"),
    ("", "", "", "", "", METHODS[0]),
    ("P6", None, "Pressure", "tap", "down"),
    (),
)
_DIRTY_WIDE_ROWS = (
    *[(0, (20,), [0.1, NAN, 3.0, 4.0])] * 3,
    (0, (21,), [None, 2.0, 3.0, 4.0]),
    (0, (10,), [1.0, 2.0, 3.0, 4.0]),
    (1, (10,), [INF, 5.0, 2.0]),
    (1, None, [1.0, 2.0, 3.0]),
    (1, (11,), None),
    (2, (12,), []),
    (3, (13,), []),
    (4, (14,), [1.0, 2.0]),
    (9, (15,), [1.0]),
)
_DIRTY_TAGS = (*"F1 F1 F2 F3 F4 F5 F6 P1 P2 P3 P4 P5 P6 p1".split(), None)
_DIRTY_FLOWS = ("in", "link", "back", "draw", "loop", "well", "unlisted")
_DIRTY_PRESSURES = ("pump", "Pump", "tap é", "tap")


def make_dirty_networks() -> Tables:
    """Build two networks with the same names and data quality issues, and one with no data."""
    rng = random.Random(3)
    table_sets = [_make_dirty_layout(n) for n in (1, 2, 3)]
    table_sets += [
        {
            "measurements": _make_dirty_facts(n, rng),
            "series_history": _make_dirty_history(n, rng),
        }
        for n in (1, 2)
    ]
    table_names = {name for tables in table_sets for name in tables}
    return {
        name: [row for tables in table_sets for row in tables.get(name, [])]
        for name in table_names
    }


def _make_dirty_layout(network_id: int) -> Tables:
    upstream, downstream, remote, no_stations, unknown = range(
        10 * network_id, 10 * network_id + 5
    )

    def assign_ids(*rows: tuple) -> list[tuple]:
        return [(100 * network_id + index, *row) for index, row in enumerate(rows)]

    return {
        "signal_config": make_config_rows(*_DIRTY_CONFIG, network=network_id),
        "signals": assign_ids(*((network_id, tag) for tag in (*_DIRTY_TAGS, "F7"))),
        "areas": [
            (area_id, network_id, name, "in")
            for area_id, name in zip(
                (upstream, downstream, remote, no_stations),
                ("up", "down", "far", "tap"),
            )
        ],
        "stations": assign_ids(
            (upstream, "a", 1, "pump", ["in", "back"]),
            (upstream, "a", 0, "pump", ["in", "back"]),
            (upstream, "b", 2, "Pump", None),
            (upstream, "c", 3, "pump", ["in", None]),
            (downstream, "d", 0, "Pump", ["well", "well"]),
            (downstream, "e", 0, "ghost", []),
            (remote, "f", 0, "pump", ["dead"]),
            (unknown, "g", 0, "pump", ["in"]),
        ),
        "pressure_points": assign_ids(
            (upstream, "x", "tap", "draw", 10.0),
            (upstream, "x", "tap é", ""),
            (upstream, "never runs", "tap é", "draw", INF),
            (upstream, "no limit", "tap", "draw", NAN),
            (downstream, "no meter data", "tap", "ghost", 10.0),
            (downstream, "no gauge data", "dead"),
            (downstream, "always runs", "tap é", "loop", -50.0),
            (remote, "no fit", "tap"),
            (no_stations, "no station", "tap"),
            (unknown, "no area", "tap"),
            (None, "", "tap"),
        ),
        "validation_rules": assign_ids(
            (
                network_id,
                "Flow",
                datetime(2022, 6, 21, 2),
                datetime(2022, 6, 22, 2, 15),
            ),
            (
                network_id,
                "Pressure",
                datetime(2022, 6, 22),
                datetime(2022, 6, 22, 23, 45),
            ),
            (
                network_id,
                "Flow",
                datetime(2022, 6, 25, 2, 30),
                datetime(2022, 6, 25, 2, 30),
            ),
            (network_id, "Level", datetime(2022, 6, 30, 12), datetime(2999, 1, 1)),
            (network_id, "Flow", datetime(2022, 6, 28), datetime(2022, 6, 27)),
            (network_id, "Wind", datetime(2022, 6, 1), datetime(2022, 7, 1)),
            (network_id, "Flow", datetime(2022, 6, 1)),
            (network_id, None, datetime(2022, 6, 1), datetime(2022, 7, 1)),
        ),
        "wide_extracts": assign_ids(
            (network_id, ["pump", "ts", None, "pump"]),
            (network_id, ["Pump", "a.`b`", "pump"]),
            (network_id, []),
            (network_id, None),
            (network_id, ["only in rejected rows"]),
        ),
        "wide_rows": [
            (100 * network_id + extract_index, ts and datetime(2022, 6, *ts), readings)
            for extract_index, ts, readings in _DIRTY_WIDE_ROWS
        ],
    }


def _make_dirty_reading(
    rng: random.Random, is_pressure: bool, previous: float | None
) -> float | None:
    random_value = rng.random()
    if random_value < 0.015:
        return rng.choice([None, NAN, INF, -INF])
    if random_value < 0.05:
        return previous
    if random_value < 0.09:
        return rng.choice(
            [100.0, 600.0, 99.5, 640.0] if is_pressure else [10.0, 0.0, -0.0, -4.0]
        )
    return round(rng.uniform(250, 450) if is_pressure else rng.uniform(0, 25), 2)


def _make_dirty_history(network_id: int, rng: random.Random) -> list[tuple]:
    """Generate 15-minute readings around and after midnight, plus off-grid and outlier times."""
    timestamps = [
        datetime(2022, 6, 20) + timedelta(days=day, minutes=15 * step)
        for day in range(12)
        for step in (-3, -2, -1, 0, 1, 2, 8, 9, 10, 11, 15, 16)
    ]
    timestamps += [datetime(2022, 6, 23, 23, 52, 1), datetime(2022, 6, 24, 0, 7, 1)]
    timestamps += [datetime(2000, 1, 1)]
    # Nonexistent local times: these fall in the DST gap of the tests' time zone.
    timestamps += [datetime(2022, 3, 27, 2, minute) for minute in (15, 30, 45)]
    rows = [
        (network_id, "dead", ts, NAN)
        for ts in (timestamps[0], datetime(2022, 6, 19, 12))
    ]
    for name in _DIRTY_FLOWS + _DIRTY_PRESSURES:
        reading = None
        for ts in sorted(timestamps):
            reading = _make_dirty_reading(rng, name in _DIRTY_PRESSURES, reading)
            if rng.random() > 0.005:
                rows.append((network_id, name, ts, reading))
    return rows


def _make_dirty_facts(network_id: int, rng: random.Random) -> list[tuple]:
    """Generate irregular facts around midnight, with duplicates, late data and null timestamps.

    Signals may start late or stop early, but all of them report on the second night.
    """
    rows = [(100 * network_id + 99, make_ts("00:00"), make_ts("01:00"), 1.0)]
    for index, tag in enumerate(_DIRTY_TAGS):
        reading = None
        for day in range(rng.choice([1, 1, 2]), rng.choice([3, 6, 6])):
            for _ in range(40 if day == 2 else rng.choice([0, 12, 30])):
                offset = rng.choice(
                    [60 * rng.randint(-150, 150), rng.uniform(-9000, 9000)]
                )
                ts = make_ts("00:00", day) + timedelta(seconds=offset)
                for _ in range(rng.choice([1, 1, 1, 3])):
                    reading = _make_dirty_reading(
                        rng, str(tag).startswith("P"), reading
                    )
                    delay = timedelta(days=3 if rng.random() < 0.1 else 0)
                    booking_date = datetime(ts.year, ts.month, ts.day) + delay
                    event_ts = ts if rng.random() > 0.02 else None
                    rows.append(
                        (100 * network_id + index, booking_date, event_ts, reading)
                    )
    return rows
