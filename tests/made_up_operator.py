"""Synthetic test data for a small bus operator, with deliberately corrupted and edge-case rows.

The towns lie on the antimeridian, near the North Pole and on the prime meridian. Ping intervals and ingestion
delays fall on and next to every threshold, and a third of the trips share one vehicle number to simulate key skew.
"""

import itertools
import json
import math
import random
from datetime import timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from kerbside.sources.archive import RAW_SCHEMAS
from kerbside.sources.csv_files import DISPATCH_CSV, ROUTE_COLUMNS
from tests.support import (
    DAY,
    HOUR,
    KM_PER_DEGREE,
    MINUTE,
    NEW_YEAR_MS,
    encode_polyline,
    ms_to_datetime,
)

TOWNS = {"0": (-0.002, 179.996), "p": (89.9, 20.0), "É": (38.0, -0.003)}
VEHICLES = ["0000000000"] * 4 + [
    "007",
    "7",
    "bus",
    "BUS",
    " bus",
    "a/b=c",
    "__HIVE_DEFAULT_PARTITION__",
    "v" * 300,
]
NAMES = [
    "Café",
    " cafe\u0301 ",
    "CAFÉ",
    "Cafe",
    'A, "B"\\',
    "two\r\nlines",
    "",
    " ",
    None,
    "बस",
]
PING_INTERVALS_MS = (
    [15_000] * 12 + [60_000] * 12 + [1, 15_001, 120_000, 120_001, 300_000, 300_001]
)
LONG_PING_INTERVALS_MS = [30 * MINUTE, 30 * MINUTE + 1, HOUR, HOUR + 1]
INGESTION_DELAYS = [timedelta(minutes=5)] * 40 + [
    threshold + timedelta(microseconds=offset)
    for threshold in (timedelta(), timedelta(hours=1), timedelta(days=7))
    for offset in (-1, 0, 1)
]
BAD_NUMBERS = [
    None,
    "",
    "NaN",
    "Infinity",
    "1e999",
    "38,01",
    "0x1p3",
    "1d",
    "\t1",
    "91",
    "-181",
    "0",
    "-0.0",
    "1.",
    ".5",
]
BAD_TIMESTAMPS = [
    None,
    "",
    "0",
    "-1",
    "1.7E+12",
    "2024-01-01",
    "1,704",
    "9223372036854775807",
    "9223372036854775808",
]


def write_archive(output_dir, seed=0):
    rng = random.Random(seed)
    stop_coords = _generate_stops(rng)
    routes = _generate_routes(rng, stop_coords)
    pings, sessions = _generate_pings_and_sessions(rng, stop_coords, routes)
    stops = [
        (stop, rng.choice(NAMES), f"{lat:.6f}", f" {lon:.6f}")
        for stop, (lat, lon) in stop_coords.items()
    ]
    stops += [
        ("nowhere", "x", None, "1"),
        ("beyond", "x", "90.1", "1"),
        ("comma", "x", "1,5", "1"),
        ("origin", "x", "0", "0"),
    ]
    tables = {
        "gps_raw": pings + _make_track_with_swap(),
        "dispatch_raw": sessions,
        "dispatch_files": _generate_dispatch_files(sessions),
        "stop_raw": stops,
        "route_raw": [
            _generate_route_row(rng, stop_coords, route, seq)
            for route, seq in routes.items()
        ],
        "stop_docs": _generate_releases(
            rng, lambda: _generate_stop_document(rng, stop_coords)
        ),
        "route_docs": _generate_releases(
            rng, lambda: _generate_route_document(rng, routes)
        ),
    }
    arrow_types = {
        "string": pa.string(),
        "bigint": pa.int64(),
        "timestamp_ltz": pa.timestamp("us"),
    }
    for name, rows in tables.items():
        fields = [field.split() for field in RAW_SCHEMAS[name].split(", ")]
        columns = {
            column: pa.array(values, arrow_types[dtype])
            for (column, dtype), values in zip(fields, zip(*rows))
        }
        pq.write_table(pa.table(columns), f"{output_dir}/{name}.parquet")


def _make_track_with_swap():
    positions = [("38.5", "-0.5"), ("-0.5", "38.501"), ("38.502", "-0.5")]
    ingested_at = ms_to_datetime(NEW_YEAR_MS + 5 * MINUTE).replace(tzinfo=None)
    return [
        ("swapper", *position, str(NEW_YEAR_MS + i * MINUTE), ingested_at)
        for i, position in enumerate(positions)
    ]


def _offset_position(position, north_km, east_km):
    lon = position[1] + east_km / KM_PER_DEGREE / math.cos(math.radians(position[0]))
    return position[0] + north_km / KM_PER_DEGREE, (lon + 180) % 360 - 180


def _generate_stops(rng):
    stop_coords = {}
    for town, centre in TOWNS.items():
        for i in range(9):
            north_km, east_km = (
                0.28 * step + rng.uniform(-0.03, 0.03) for step in divmod(i, 3)
            )
            stop_coords[f"{town}{i}"] = _offset_position(centre, north_km, east_km)
        stop_coords[f"{town}twin"] = stop_coords[f"{town}4"]
        for bay in range(1, 4):
            stop_coords[f"{town}bay{bay}"] = _offset_position(
                stop_coords[f"{town}1"], -0.045 * bay, 0
            )
    return stop_coords


def _generate_routes(rng, stop_coords):
    routes = {
        "none": None,
        "empty": [],
        "lonely": ["É8"],
        "ghostly": ["ghost", "ghoul"],
        "coach": ["00", "É0"],
    }
    for town in TOWNS:
        seq = rng.sample(
            [stop for stop in stop_coords if stop[0] == town and len(stop) == 2], 7
        )
        routes[f"{town}01"] = seq[:6]
        routes[f"{town}copy"] = seq[:6]
        routes[f"{town}02"] = seq[5::-1]
        routes[f"{town}ring"] = [*seq[3:], seq[3]]
        routes[f"{town}odd"] = [
            *seq[:2],
            *seq[:2],
            seq[1],
            "",
            seq[2],
            "ghost",
            seq[6],
            seq[4],
            "",
        ]
    return routes


def _generate_route_row(rng, stop_coords, route, seq):
    points = [stop_coords[stop] for stop in seq or [] if stop in stop_coords]
    poly = encode_polyline(points)
    values = {
        "route_id": route,
        "seq": None if seq is None else " ".join(seq),
        "ag": rng.choice([route[0], route[0], route[0], "shared", "", None]),
        "poly": rng.choice(
            [poly] * 12
            + [
                poly[:-1],
                poly + " ",
                poly + "_______??",
                encode_polyline([*points, (91, 0)]),
            ]
        ),
        "distance": rng.choice(["1200.5", " 1e3 ", "", "n/a"]),
        "name": rng.choice(NAMES),
        "sid": "007",
    }
    return tuple(values.get(column) for column in ROUTE_COLUMNS)


def _generate_pings_and_sessions(rng, stop_coords, routes):
    pings, sessions, last_trip_end_ms = [], [], {}

    def random_ingestion_time(ms):
        return (ms_to_datetime(ms) + rng.choice(INGESTION_DELAYS)).replace(tzinfo=None)

    def emit_ping(vehicle, position, ms, noise_km):
        lat, lon = _offset_position(
            position, rng.gauss(0, noise_km), rng.gauss(0, noise_km)
        )
        row = [
            vehicle,
            f"{lat:.6f}",
            rng.choice(["{:.6f}", " {:+.8E} "]).format(lon),
            str(ms),
        ]
        if rng.random() < 0.04:
            column = rng.randrange(4)
            row[column] = rng.choice(
                [[None, ""], BAD_NUMBERS, BAD_NUMBERS, BAD_TIMESTAMPS][column]
            )
        pings.extend(
            (*row, random_ingestion_time(ms))
            for _ in range(rng.choice([1] * 12 + [2, 3]))
        )

    active_routes = [route for route in routes if route[0] in TOWNS]
    for _ in range(220):
        vehicle, route = rng.choice(VEHICLES), rng.choice(active_routes + ["É01"] * 6)
        day_offset_ms = rng.choice([0] * 9 + [3, 4, 4, 14]) * DAY
        start = ms = NEW_YEAR_MS + day_offset_ms + rng.randrange(-90, 480) * MINUTE
        if vehicle in last_trip_end_ms and rng.random() < 0.4:
            start = ms = last_trip_end_ms[vehicle] + rng.choice(
                [0, -MINUTE, *LONG_PING_INTERVALS_MS]
            )
        elif sessions and rng.random() < 0.3:
            route, start = prev_trip[0], prev_trip[1] + rng.choice([0, 15_000, 120_000])
            ms = start
        prev_trip = route, start
        for stop in routes[route]:
            if stop in stop_coords and rng.random() < 0.9:
                for _ in range(rng.choice([1, 1, 2, 3, 9])):
                    emit_ping(
                        vehicle, stop_coords[stop], ms, rng.choice([0.003] * 4 + [0.02])
                    )
                    ms += rng.choice(
                        [0, *LONG_PING_INTERVALS_MS]
                        if rng.random() < 0.02
                        else PING_INTERVALS_MS
                    )
                for _ in range(rng.choice([0, 1, 1, 4])):
                    emit_ping(
                        vehicle,
                        _offset_position(stop_coords[stop], 0.14, 0.12),
                        ms,
                        0.006,
                    )
                    ms += rng.choice(PING_INTERVALS_MS)
        last_trip_end_ms[vehicle] = ms
        for _ in range(rng.choice([0, 1, 1, 1, 1, 1, 2])):
            end = rng.choice(
                [ms] * 30
                + [None, -1, start, start + DAY, start + DAY + 1, ms - ms % HOUR + HOUR]
            )
            reported_route = rng.choice(
                [route] * 14 + [route[0] + "02", route[0] + "02", "unknown", "", None]
            )
            count = rng.choice(["1", " +2 ", "1,000", None])
            sessions.append(
                (
                    vehicle,
                    str(start),
                    end and str(end),
                    reported_route,
                    count,
                    random_ingestion_time(start),
                )
            )

    extreme_duration_session = (
        "7",
        str(-(2**63)),
        str(2**63 - 2),
        "É01",
        "1",
        random_ingestion_time(NEW_YEAR_MS),
    )
    no_ping_sessions = [
        (
            bus,
            str(NEW_YEAR_MS),
            str(NEW_YEAR_MS + HOUR),
            "001",
            "1",
            random_ingestion_time(NEW_YEAR_MS),
        )
        for bus in ("mute", "", None)
    ]
    null_ping = (None, None, None, None, random_ingestion_time(NEW_YEAR_MS))
    timestamp_variants = [
        "1704067200",
        " +1704067200 ",
        "1604067200",
        "2024-01-01T00:00:00.5Z",
        "2023-12-32T00:00:00Z",
    ]
    for timestamp, lat in itertools.product(
        [*timestamp_variants, str(NEW_YEAR_MS)], ["38.5", "38,5", "1,234,5", "91,0"]
    ):
        pings.append(
            (
                "bus",
                lat,
                "1",
                timestamp,
                ms_to_datetime(NEW_YEAR_MS + MINUTE).replace(tzinfo=None),
            )
        )
    return [*pings, *pings[:1] * 20, null_ping], [
        *sessions,
        extreme_duration_session,
        *no_ping_sessions,
        *no_ping_sessions,
    ]


def _generate_dispatch_files(sessions):
    header = ",".join(DISPATCH_CSV.headers.values())
    lines = [
        ",".join(value or "" for value in session[:5]) for session in sessions[:30]
    ]
    reordered_header = ",".join(
        f'"{name.upper()}"'
        for name in ("remark", *list(DISPATCH_CSV.headers.values())[3::-1])
    )
    bodies = [
        "\n".join(
            [
                header,
                *lines,
                "",
                header,
                "short",
                ",,,,",
                'a"b,1,2,r,1',
                '"open,1,2,r,1',
                "",
            ]
        ),
        "\ufeff"
        + "\r\n".join(
            [
                reordered_header,
                '"said ""late"", twice",007,2,1,"a,""b"""',
                reordered_header,
                '"",,"","",""',
            ]
        ),
        header,
        "export failed\nsorry",
        "",
        None,
    ]
    return [
        (file_id, ms_to_datetime(NEW_YEAR_MS).replace(tzinfo=None), body)
        for file_id, body in enumerate(bodies * 2)
    ]


def _generate_stop_document(rng, stop_coords):
    stops = {
        "new": {"lat": 1, "lon": "2.5", "name": "New"},
        "origin": {"lat": 0, "lon": 0.0, "name": "x"},
        "comma": 5,
    }
    for stop in rng.sample(list(stop_coords), len(stop_coords) // 3):
        lat, lon = (float(f"{degrees:.6f}") for degrees in stop_coords[stop])
        stops[stop] = {
            "lat": rng.choice([lat] * 8 + [str(lat), None, True]),
            "lon": lon,
            "name": rng.choice(NAMES),
        }
    document = {"TRAM": {"t": {}}, "BUS": stops}
    return rng.choice([document, [document]])


def _generate_route_document(rng, routes):
    entries = {}
    for route in rng.sample(list(routes), len(routes) - 2):
        seq = routes[route]
        entries[route] = {
            "seq": rng.choice([seq] * 6 + [seq and seq[1:], [], None]),
            "name": rng.choice(NAMES),
        }
        entries[route] |= rng.choice(
            [
                {},
                {
                    "il": True,
                    "isLive": False,
                    "o": [1, 2.5],
                    "sf": [],
                    "fare": {"min": 5},
                },
            ]
        )
    return entries


def _generate_releases(rng, make_document):
    releases = []
    for doc_id in rng.sample(range(100), 24):
        body = json.dumps(
            make_document(),
            indent=rng.choice([None, 2]),
            ensure_ascii=rng.random() < 0.5,
        )
        body = rng.choice([body] * 16 + [body[:-1], body + " x", None, "", "{}", "[]"])
        ingested_at = ms_to_datetime(
            NEW_YEAR_MS + rng.randrange(12) * DAY // 2
        ).replace(tzinfo=None)
        releases.append((doc_id, rng.choice(["north", "south"]), ingested_at, body))
    return releases
