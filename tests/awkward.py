"""A small synthetic dataset made up mostly of edge cases.

The data is skewed: a third of the trips start at one position, a third of the geofences are exact
or near duplicates of one rectangle, and a third of the fixes belong to one trip.
"""

import random
from datetime import datetime, timedelta

TAXI_STAND_POSITION = (-74.083412, 40.687265)

# Deliberately malformed or unusually formatted values.
EDGE_CASE_POINTS = [
    None,
    "",
    "(,)",
    "(1)",
    "(NaN,NaN)",
    "(-Infinity,40.7)",
    "(-74.08,4e999)",
    "(-74.08d,40.7f)",
    "(0x1p3,40.7)",
    "(−74.08,40.7)",
    "(0,0)",
    "(-0.0,0e5)",
    "(1e300,-1e300)",
    "(5000000000,-7000000000)",
    "(40.687265,-74.083412)",
    "( -74.083412 , 40.687265 )",
    "((-7.4083412e+01,+4.0687265E+01))",
    "-74.083412,40.687265,12.5",
    "(-74.,40.76)",
    "(-74.10,40.68)",
    "(-74.07,40.71)",
    "(-74.5,40.5)",
    "(-74.500001,40.499999)",
    "(-73.695,40.91)",
    "(180,-90)",
    f"(-74.08{'0' * 300}1,40.69)",
]
EDGE_CASE_TIMESTAMPS = [
    None,
    "",
    "unknown",
    "2012-01-05",
    "2012-01-05T13:05:09",
    "2012-01-05 13:05:9Z",
    "2012-02-30 10:00:00",
    "2012-01-15 24:00:00",
    "0000-00-00 00:00:00",
    "2012-1-5 1:2:3",
    " 2012-02-29 23:59:59.999 ",
    "2012-03-11 02:30:00",
    "2011-11-06 01:30:00",
    "2011-10-01 00:00:00",
    "2012-03-31 23:59:59",
    "2012-01-01 23:30:00",
    "1969-12-31 23:59:59",
    "2088-03-03 15:29:00",
]
EDGE_CASE_NUMBERS = [
    None,
    "",
    "two",
    "-1",
    "0",
    " 2 ",
    "1.0",
    "2.5",
    "3e0",
    "208",
    "7,50",
    "4e999",
    "2d",
]
EDGE_CASE_RECTANGLES = [
    None,
    "",
    "xmin,ymin,xmax,ymax",
    "-74.1,40.6,-74.0",
    "-74.1,40.6,-74.0,NaN",
    "-74.10,40.68,-74.07,40.71",
    "-74.10,40.68,-74.07,40.71",
    "-74.1,40.68,-74.07,40.710",
    " -74.1, 40.68, -74.07, 40.71 ",
    '-74.09,40.68,-74.08,40.69,the "north\\" 北口',
    "-74.09,40.68,-74.08,40.69,🚕",
    "-74.09,40.68,-74.08,40.69,～",
    "-74.07,40.71,-74.0,40.76",
    "-74.083412,40.687265,-74.083412,40.687265",
    "-74.083412,40,-74.083412,41",
    "-74.0,40.8,-74.2,40.6",
    "-74.5,40.5,-73.7,40.9",
    "-0,-0,1,1",
    "0,0,1,1",
    "10,10,11,11",
    "4e9,-8e9,6e9,-6e9",
    "-1e308,50,1e308,1e308",
    "-1.7e308,60,1.7e308,60",
    "1e-200,1e-200,2e-200,2e-200",
]
FILE_NAMES = [
    "trips_2012-01.csv",
    "trips_2012-02.csv",
    "../up/a b%20*.csv",
    "_hidden",
    "",
    "año",
]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate the rows of every table, deterministically for a given seed."""
    rng = random.Random(seed)
    trips = [_generate_trip(rng, trip_id) for trip_id in range(-5, 700)]
    trips += [(1000 + i, *trip[1:]) for i, trip in enumerate(trips[:20])]
    return {
        "trips": trips,
        "trip_lines": _generate_trip_lines(rng, trips),
        "zones": [
            (text,)
            for text in EDGE_CASE_RECTANGLES
            + [_generate_rectangle(rng, 0.03) for _ in range(25)]
        ],
        "geofences": list(enumerate(_generate_geofences(rng), start=-3)),
        "stands": list(
            enumerate(EDGE_CASE_POINTS + [_generate_point_text(rng) for _ in range(40)])
        ),
        "pickup_feed": _generate_feed_messages(rng),
        "trip_fixes": _generate_gps_fixes(rng),
        "run_tasks": [
            (3, 1, "HotZoneAnalysis", ["../up/a b%20*.csv", "zones"]),
            (4, 1, "hotcellanalysis", [""]),
            (9, 1, "hotzoneanalysis", ["año", "trips_2012-01.csv"]),
            (10, 1, "nonsense", []),
            (1, -2, "hotcellanalysis", ["zones"]),
            (2, 3, "hotzoneanalysis", [None, "zones"]),
            (5, 4, "hotzoneanalysis ", ["_hidden", "zones"]),
            (6, 5, "hotzoneanalysis", ["_hidden", "geofences"]),
            (7, 5, "hotcellanalysis", ["_hidden", "zones"]),
        ],
    }


def _generate_position(rng: random.Random) -> tuple[float, float]:
    stddev = rng.choice([0, 0, 0.002, 0.002, 0.01, 0.2])
    return round(rng.gauss(TAXI_STAND_POSITION[0], stddev), 6), round(
        rng.gauss(TAXI_STAND_POSITION[1], stddev), 6
    )


def _generate_point_text(rng: random.Random) -> str | None:
    return (
        rng.choice(EDGE_CASE_POINTS)
        if rng.random() < 0.2
        else "({},{})".format(*_generate_position(rng))
    )


def _time(rng: random.Random) -> str | None:
    if rng.random() < 0.15:
        return rng.choice(EDGE_CASE_TIMESTAMPS)
    max_offset = rng.choice([20, 1_000, 26_000])
    return str(
        datetime(2012, 1, 1)
        + timedelta(minutes=5 * rng.randint(-max_offset, max_offset))
    )


def _generate_trip(rng: random.Random, trip_id: int) -> tuple:
    passengers = rng.choice(EDGE_CASE_NUMBERS + list("123456789"))
    fare = rng.choice(EDGE_CASE_NUMBERS + [f"{rng.uniform(3, 90):.2f}"] * 30)
    return (
        trip_id,
        rng.choice(FILE_NAMES),
        "QLM",
        _time(rng),
        _time(rng),
        passengers,
        "1.5",
        _generate_point_text(rng),
        _generate_point_text(rng),
        rng.choice(["CARD", "Cash"]),
        fare,
        rng.choice([None, "", "such a\\", "длинная заметка " * 700]),
    )


def _generate_trip_lines(rng: random.Random, trips: list[tuple]) -> list[tuple]:
    malformed_lines = ["", "   ", "Z", ";;;;;;;;;;;;", "a;time;b;c;d;point"]
    oversized_line = "a;2012-01-05 13:05:09;b;c;d;(-74.08,40.69)" + ";x" * 30_000
    lines = [(FILE_NAMES[0], text) for text in [*malformed_lines, oversized_line]]
    for _, file_name, *fields in trips:
        values = [field or "" for field in fields]
        line_variants = [
            ";".join(values),
            ";".join(f'"{field}"' for field in values),
            ";".join(['"#1; night fleet"', *values[1:], "extra", "fields"]),
            ";".join(["#", *values[1 : rng.randint(1, 9)]]),
            ",".join(values),
        ]
        lines.append((file_name, rng.choices(line_variants, [10, 2, 2, 2, 1])[0]))
    return lines


def _generate_rectangle(rng: random.Random, size: float) -> str:
    lon, lat = _generate_position(rng)
    left, down, right, up = (rng.uniform(0, size) for _ in range(4))
    return f"{lon - left:.4f},{lat - down:.4f},{lon + right:.4f},{lat + up:.4f}"


def _generate_geofences(rng: random.Random) -> list[str | None]:
    def shift_rectangle(lon_offset: float) -> str:
        return f"{-74.085 + lon_offset:.6f},40.686,{-74.082 + lon_offset:.6f},40.689"

    overlap_chain = [shift_rectangle(0.0009 * step) for step in range(30)]
    duplicates = [shift_rectangle(0)] * 35 + [
        shift_rectangle(rng.uniform(-0.0002, 0.0002)) for _ in range(35)
    ]
    extreme_rectangles = [
        "-180,-90,180,90",
        "-170,-90,180,90",
        "-1e150,-1e150,1e150,1e150",
        "0,0,1e-12,1e-12",
    ]
    random_rectangles = [
        _generate_rectangle(rng, rng.choice([0.001, 0.004, 0.3])) for _ in range(90)
    ]
    geofences = (
        EDGE_CASE_RECTANGLES
        + overlap_chain
        + duplicates
        + extreme_rectangles
        + random_rectangles
    )
    rng.shuffle(geofences)
    return geofences


def _generate_feed_messages(rng: random.Random) -> list[tuple]:
    lags = [0, 0, 0, 2.5, 600, 3600, -3600, 3600.000001, -3600.000001, 200_000, -2e9]
    bad_coordinates = [None, float("nan"), float("inf"), 0.0, 1e300]
    messages = []
    for message_id in range(400):
        # Covers the spring daylight saving transition in the test session's time zone.
        received_at = datetime(2012, 3, 10) + timedelta(
            minutes=10 * rng.randint(0, 200)
        )
        pickup_ts = received_at - timedelta(seconds=rng.choice(lags))
        lon, lat = _generate_position(rng)
        messages.append(
            (
                message_id,
                rng.choice([None, *range(30)]),
                pickup_ts if rng.random() < 0.97 else None,
                lon if rng.random() < 0.95 else rng.choice(bad_coordinates),
                lat if rng.random() < 0.95 else rng.choice(bad_coordinates),
                received_at,
            )
        )
    return messages + rng.choices(messages, k=60)


def _generate_gps_fixes(rng: random.Random) -> list[tuple]:
    fixes = [
        (
            fix_id,
            rng.choice(
                [11, 11, None, fix_id % 40, rng.randint(0, 700), 900 + fix_id % 7]
            ),
            rng.choice([None, datetime(2012, 4, 1), datetime(2012, 4, 2)]),
            rng.choice(
                [
                    "upsert",
                    "upsert",
                    "upsert",
                    "delete",
                    "delete",
                    "UPSERT",
                    "undo",
                    None,
                ]
            ),
            _time(rng),
            _generate_point_text(rng),
        )
        for fix_id in range(200)
    ]
    return fixes + fixes[::9]
