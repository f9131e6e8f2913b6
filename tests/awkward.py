"""Generate a small dataset that covers as many edge cases as possible.

All data is synthetic, and the malformed timestamps and locations are intentional.
"""

import math
import random

from tests.support import BASE_EPOCH_S, timestamp_at, location, write_tables

NAN, INF = math.nan, math.inf

IDS = ["a", "A", "a ", "", "é", "é", "测", "￮", "🎈", "🎈" * 50, "x" * 51]

INVALID_TIMES = [
    None,
    "",
    "n/a",
    "-1",
    "12",
    "1708905600.5",
    "1708905600000",
    " 708905600",
    "1708905600\n",
    "+708905600",
]
INVALID_TIMES += [
    "١٧٠٨٩٠٥٦٠٠",
    "2024-02-26",
    "1708905600 ",
    "17089056e1",
    "1708905600" * 9,
]

EDGE_CASE_LOCATIONS = [
    None,
    "",
    "null",
    "no fix",
    "{}",
    "[1, 2]",
    '[{"latitude": 1, "longitude": 2}]',
    '{"latitude": "1.5"}',
    '{"latitude": "1.5", "longitude": "2.5"',
    '{"latitude": "1.5", "longitude": "2.5"} and more',
    '{"latitude": "1.5", "longitude": "2.5"}, {}',
    '{"latitude": "1.5", "longitude": "2.5",}',
    "{'latitude': '1.5', 'longitude': '2.5'}",
    '{"Latitude": "1.5", "Longitude": "2.5"}',
    '{"latitude": null, "longitude": 2.5}',
    '{"latitude": true, "longitude": [2.5]}',
    '{"latitude": NaN, "longitude": 2.5}',
    '{"latitude": 01.5, "longitude": 2.5}',
    '{"latitude": "NaN", "longitude": "Infinity"}',
    '{"latitude": "1,5", "longitude": "2.5°"}',
    '{"latitude": "1.5d", "longitude": "0x1p1"}',
    '{"latitude": "90.000001", "longitude": "0.0"}',
    '{"latitude": 0.0, "longitude": -180.5}',
    '{"gps": {"latitude": 1.5, "longitude": 2.5}}',
    '{"gps": {"latitude": 9, "longitude": 9}, "longitude": 2.5, "latitude": 1.5}',
    ' {\n\t"latitude" : " 15e-1 " , "longitude" : 0.25E1 } ',
    '{"longitude":"-0.000000","latitude":"90.000000"}',
    '{"longitude": 180.0, "latitude": -12.25}',
    '{"latitude": 1, "longitude": "2", "note": "' + "señal 測位 " * 5000 + '"}',
]

SITES = [(0.0, 179.9998), (89.9998, 10.0), (-33.5, -70.0), (0.0001, -0.0001)]

# Gaps between readings, chosen to fall on both sides of every query threshold.
READING_GAPS_S = [1] * 40 + [0, 0, 2, 5, 29, 30, 59, 60, 61, 119, 299, 300, 301]


def write_edge_case_tables(output_dir, seed=7):
    rng = random.Random(seed)
    devices = _generate_device_rows(rng)
    return write_tables(
        output_dir,
        devices=devices,
        probe_readings=_generate_probe_rows(rng),
        uplinks=_generate_uplinks(rng, devices),
        aggregated_data=_generate_hourly_aggregates(rng),
        probe_aggregates=_generate_probe_archive(rng),
        rollup_runs=_generate_rollup_runs(rng),
    )


def _maybe_edge_case(rng, default, *edge_cases, chance=0.05):
    return rng.choice(edge_cases) if rng.random() < chance else default


def _normalize_position(latitude, longitude):
    return min(latitude, 90.0), (longitude + 180) % 360 - 180


def _generate_device_rows(rng):
    rows = [
        ("lone", None, None, str(BASE_EPOCH_S + 3600)),
        ("steady", 30, location(5, 5), str(BASE_EPOCH_S + 7200)),
    ]
    rows += [("never", 1, location(1, 1), time) for time in INVALID_TIMES] + [
        (None, 1, None, str(BASE_EPOCH_S))
    ]
    rows += [
        ("odd", 20, raw_location, str(BASE_EPOCH_S + 3590 + i // 2))
        for i, raw_location in enumerate(EDGE_CASE_LOCATIONS)
    ]
    rows += [
        (
            "parked",
            46,
            location(-33.5, -70.0003),
            str(BASE_EPOCH_S + 79_200 + 250 * step),
        )
        for step in range(60)
    ]
    rows += [
        ("complete", 20 + i % 2, location(9, i / 1e4), str(BASE_EPOCH_S + 600 + i))
        for i in range(600)
    ]
    for device_idx, device_id in enumerate(IDS):
        for track_idx, start_s in enumerate(
            (3000, 21_000, 85_900, 193_900)[device_idx % 2 :]
        ):
            rows += _generate_track(
                rng,
                device_id,
                start_s,
                SITES[(device_idx // 3 + track_idx) % len(SITES)],
            )
    rng.shuffle(rows)
    return rows


def _generate_track(rng, device_id, offset_s, site):
    latitude, longitude = site
    temperature = rng.choice([25, 41, 44])
    speed = 0.0
    for _ in range(110):
        offset_s += rng.choice(READING_GAPS_S)
        speed = _maybe_edge_case(rng, speed, 0.0, 0.0, 1e-5, 1e-4)
        latitude, longitude = _normalize_position(
            latitude + speed * rng.uniform(-1, 1), longitude + speed
        )
        temperature += _maybe_edge_case(rng, 0, -3, -1, 1, 3, chance=0.1)
        raw_location = _maybe_edge_case(
            rng,
            location(latitude, longitude),
            *EDGE_CASE_LOCATIONS[:4],
            location(20, 30),
            location(21, 30),
        )
        row = (
            device_id,
            _maybe_edge_case(rng, temperature, None, -127, 85),
            raw_location,
            str(BASE_EPOCH_S + offset_s),
        )
        yield from [row] * _maybe_edge_case(rng, 1, 2, 3)


def _generate_probe_rows(rng):
    rows = [
        ("a", time, 1.0, 1.0, 1.0, 1.0, None)
        for time in (None, 12, -BASE_EPOCH_S, BASE_EPOCH_S * 1000)
    ]
    rows += [
        (None, BASE_EPOCH_S, 1.0, 1.0, 1.0, 1.0, None),
        ("blank", BASE_EPOCH_S + 9000, None, NAN, INF, -INF, "{}"),
    ]
    for device_idx, device_id in enumerate(IDS[:6]):
        launch_s = 85_800 if device_idx < 4 else 3000
        latitude, longitude = SITES[device_idx % len(SITES)]
        for elapsed_s in range(1300 - 150 * device_idx):
            in_blackout = 585 <= elapsed_s < 625 and device_idx != 0
            if (
                in_blackout
                or 200 <= elapsed_s < 258 + device_idx
                or rng.random() < 0.04
            ):
                continue
            altitude = 200 + 8 * min(elapsed_s, 1300 - elapsed_s) + rng.uniform(-3, 3)
            measurements = (
                15 - altitude / 150 + rng.random(),
                101_325 * math.exp(-altitude / 8000),
                altitude,
                altitude / 500,
            )
            raw_location = _maybe_edge_case(
                rng,
                location(
                    *_normalize_position(
                        latitude - elapsed_s / 3e4, longitude + elapsed_s / 1e4
                    )
                ),
                None,
                "",
            )
            for _ in range(_maybe_edge_case(rng, 1, 2)):
                values = [
                    _maybe_edge_case(rng, value, None, NAN, INF, value + 1)
                    for value in measurements
                ]
                rows.append(
                    (
                        device_id,
                        BASE_EPOCH_S + launch_s + elapsed_s,
                        *values,
                        raw_location,
                    )
                )
    rows.append(("é", BASE_EPOCH_S + 18_000, 0.0, 0.0, -500.0, 0.0, location(0.3, 0.2)))
    rng.shuffle(rows)
    return rows


def _generate_uplinks(rng, devices):
    reading_keys = [
        (device_id, int(time) - BASE_EPOCH_S)
        for device_id, _, _, time in devices
        if device_id in IDS
    ]
    rows, received_s = [], 200_000.0
    for _ in range(700):
        received_s += rng.choice([0, 0.25, 7, 30, 60, 150, 300])
        lag_s = _maybe_edge_case(
            rng,
            rng.randrange(3000) / 1000,
            0,
            -30,
            599.5,
            600,
            600.000001,
            9000,
            150_000,
            chance=0.4,
        )
        device_id, measured_s = _maybe_edge_case(
            rng,
            (rng.choice([*IDS[:5], "new"]), received_s - lag_s),
            rng.choice(reading_keys),
        )
        message = (
            _maybe_edge_case(rng, device_id, None),
            timestamp_at(
                _maybe_edge_case(
                    rng, measured_s, None, -BASE_EPOCH_S - 0.5, 5 - BASE_EPOCH_S
                )
            ),
            _maybe_edge_case(rng, rng.randrange(10, 50), None),
            _maybe_edge_case(
                rng,
                round(rng.uniform(-60, 60), 6),
                None,
                NAN,
                90.0,
                91.0,
                -0.0,
                -1e-7,
                1e-6,
                chance=0.2,
            ),
            _maybe_edge_case(
                rng,
                round(rng.uniform(-80, 80), 6),
                None,
                -INF,
                -180.0,
                12.12345678,
                chance=0.1,
            ),
        )
        rows += [
            (timestamp_at(received_s + delay_s), *message)
            for delay_s in _maybe_edge_case(rng, [0], [0, 0], [0, 20, 9000])
        ]
    rng.shuffle(rows)
    return [(uplink_id, *row) for uplink_id, row in enumerate(rows)]


def _generate_hourly_aggregates(rng):
    rows = [
        ("steady", timestamp_at(7200), 30.0, 1, 0.9),
        ("retired", None, 1.0, 1, 1.0),
    ]
    for device_idx, device_id in enumerate([*IDS[2:], "old", "older", "oldest"]):
        for hour in [
            *range(-650, -590, 3),
            *range(-175, -160),
            *range(-3, 25 - device_idx),
        ]:
            for _ in range(_maybe_edge_case(rng, 1, 0, 2, 3, chance=0.15)):
                metrics = (
                    _maybe_edge_case(
                        rng, float(20 + device_idx + rng.randrange(3)), None, NAN, 85.0
                    ),
                    _maybe_edge_case(rng, rng.randrange(300 * device_idx + 1), None),
                    _maybe_edge_case(
                        rng, 250.0 * rng.randrange(4), None, NAN, INF, -5.0
                    ),
                )
                rows.append(
                    (
                        device_id,
                        timestamp_at(
                            _maybe_edge_case(rng, hour * 3600, None, chance=0.01)
                        ),
                        *metrics,
                    )
                )
    rng.shuffle(rows)
    return [(3 * i - 20, *row) for i, row in enumerate(rows)]


def _generate_probe_archive(rng):
    rows = []
    for _ in range(300):
        window_end_s = _maybe_edge_case(rng, 600 * rng.randrange(30), None, 601, 600.5)
        metrics = [
            _maybe_edge_case(rng, float(rng.randrange(3)), None, NAN, INF, chance=0.2)
            for _ in range(13)
        ]
        gaps = rng.choice([0, 0, 10, 10, 600, 600, 601, -1, None])
        rows.append(
            (
                _maybe_edge_case(rng, rng.choice(IDS[:4]), None),
                timestamp_at(window_end_s),
                *metrics,
                gaps,
                bool(gaps),
            )
        )
    return rows


def _generate_rollup_runs(rng):
    attempts = [
        (
            width_s,
            timestamp_at(window_end_s),
            attempt,
            rng.choice(["success", "success", "failed", "SUCCESS", None]),
            timestamp_at(window_end_s),
        )
        for width_s in (600, 3600)
        for window_end_s in range(width_s, 86_401, width_s)
        for attempt in range(1, rng.randrange(1, 4))
    ]
    return [(run_id, *attempt) for run_id, attempt in enumerate(attempts)]
