"""Edge-case rows for the parsing and join rules.

All data is synthetic, including the corrupted text.
"""

from datetime import datetime, timezone
from math import inf, nan

from tests.support import at, make_cme_line, make_wind_line

SERIES = 9001
ONE_HOUR = 9002
NEVER_MEASURED = 9003
FEED_ONLY = 9004
UNREGISTERED = -7
FIRST_ID = 1_000_000


def utc(*parts: int) -> datetime:
    return datetime(*parts, tzinfo=timezone.utc)


def with_row_ids(rows: list[tuple]) -> list[tuple]:
    return [(FIRST_ID + i, *row) for i, row in enumerate(rows)]


def build_edge_case_tables() -> dict[str, list[tuple]]:
    feed = with_row_ids(_feed())
    forecasts = with_row_ids(_forecasts())
    events = with_row_ids(_events())
    modes = ["auto", "Auto", "auto ", "manual", None]
    return {
        "monitors": [
            (SERIES, None),
            (ONE_HOUR, "twin"),
            (NEVER_MEASURED, "twin"),
            (FEED_ONLY, ""),
        ],
        "wind_lines": with_row_ids(_wind_lines()),
        "cme_lines": with_row_ids(_cme_lines()),
        "flare_files": with_row_ids(
            [(SERIES, name, content) for name, content in _flare_files()]
        ),
        "solar_events": events + events[:3],
        "wind_feed": feed + feed[:3],
        "forecast_log": forecasts + forecasts[:6],
        "holdout_scores": with_row_ids(_scores()),
        "grid_sites": with_row_ids(
            [
                (series, "site", mode)
                for series in (SERIES, ONE_HOUR, None)
                for mode in modes
            ]
        ),
    }


def _wind_lines() -> list[tuple]:
    lines = [
        make_wind_line(at(0), b_mag=999.9, kp_code=99, flow_speed="NaN"),
        "\t \x0b"
        + make_wind_line(
            at(1), b_mag=900, bx_gse=-900, by_gse=-999.9, e_field=-999.99, kp_code=40
        )
        + " \r",
        make_wind_line(
            at(2),
            b_mag="4,7",
            bx_gse="1.5D",
            by_gse="+.5e1",
            bz_gse="1e999",
            proton_temp="9000000.",
            kp_code=47,
        ),
        make_wind_line(
            at(3), b_mag="٣", bx_gse="0x10", by_gse="Infinity", bz_gse="-0", kp_code=100
        ).replace(" ", "\t"),
        make_wind_line(at(4), kp_code=37).replace(" 1.0 ", " 1.0#cut ", 1),
        make_wind_line(at(5), b_mag=1, kp_code=90),
        make_wind_line(at(5), b_mag=999.9, kp_code="07"),
        *(
            make_wind_line(at(hour), b_mag=hour, kp_code=kp)
            for hour, kp in {40: 50, 41: 50, 43: 60, 44: 0, 49: 43}.items()
        ),
        make_wind_line(at(9000), b_mag=7, kp_code="4.0"),
        "02024 0001 006",
        "2024 1 7 ",
        "2024 1 ",
        "2024 1#8",
        "2024 1 24",
        "2024 0 1",
        "2023 366 0",
        "2024 +1 9",
        "2024\u00a01 9 1",
        "0 1 0",
        "1 1 0",
        "9999 365 23",
        "10000 1 0",
        "2024 2147483647 0",
        "99999999999999999999 1 0",
        "  # 2024 1 10",
        "\x0c \n",
        "\u00a0",
    ]
    return [
        *((SERIES, line) for line in lines),
        (ONE_HOUR, make_wind_line(utc(2025, 12, 31, 0), kp_code=40)),
        (ONE_HOUR, make_wind_line(utc(2025, 12, 31, 1))),
        (NEVER_MEASURED, "2020 366 21"),
        (NEVER_MEASURED, "2021 1 2"),
        (UNREGISTERED, make_wind_line(utc(1999, 12, 31, 23))),
        (UNREGISTERED, make_wind_line(utc(2000, 1, 1, 0))),
    ]


def _cme_lines() -> list[tuple]:
    one_day_transit_speed = repr(149.6e6 / 86400)
    speeds = [
        "0",
        "450.",
        ".5",
        "41.5",
        "41.6",
        "0.0000001",
        "900000000000000000",
        "9" * 400,
    ]
    speeds += [".", "1.2.3", "4e2", "-4"]
    lines = [
        *(make_cme_line(at(-3, minutes=i), speed) for i, speed in enumerate(speeds)),
        *(
            make_cme_line(at(hour), one_day_transit_speed)
            for hour in (-23, -8, 0, 15, 15, 17, 40, 49)
        ),
        make_cme_line(at(0.5), 1000, "Halo"),
        make_cme_line(at(2), 800, "halo"),
        make_cme_line(at(2), 2250, "Halo?"),
        make_cme_line(at(100), 300),
        make_cme_line(at(124), 2000),
        make_cme_line(at(148, seconds=1), 90000),
        make_cme_line(at(400), 500),
        make_cme_line(at(400), 500),
        "2024/1/1 0:45:0 120 40 500.5 # Halo",
        "2024/01/01 03:00:00 90 30 400 ",
        "#2024/01/01 03:00:00 90 30 400 x",
        "2024/02/30 03:00:00 90 30 ---- x",
        "2024/01/01 03:00:60 90 30 400 x",
        "2024/01/01 24:00:00 90 30 400 x",
        "0000/01/01 03:00:00 90 30 400 x",
        "0001/01/01 03:00:00 90 30 400 x",
        "24/01/01 03:00:00 90 30 400 x",
        "1999/12/31 23:59:59 90 30 4* x",
        "2025/12/31 00:00:01 90 30 400 x",
    ]
    return [
        *((SERIES, line) for line in lines),
        (ONE_HOUR, "2025/12/31 00:00:00 Halo 360 700 x"),
    ]


_FLARE_CLASSES = [
    "M1",
    "m2.5",
    "X10",
    "C 1.5 ",
    " C1",
    "C-1",
    "C1e1",
    "C1e999",
    "M",
    "Z1",
    "C1F",
    "MNaN",
    "М2.2",
    "",
    None,
]
_TIMESTAMP_STRINGS = [
    "2024-01-01T00:00:00",
    "2023-12-31 23:59:59.999999",
    "2024-01-01 02:00:00.000001",
    "2024-01-01T02:00:00",
    "2024-01-01T02:00:00.1234567",
    "2024-01-01T02:00:00Z",
    "2024-01-01T02:00:00\n",
    "2024-01-01T24:00:00",
    "2024-01-01T02:00:60",
    "2023-02-29T02:00:00",
    "0000-01-01T00:00:00",
    "0001-01-01T00:00:00",
    "2025-12-31T23:59:59",
    "2026-01-01T00:00:00",
    "2024-01-01",
    "",
]


def _flare_files() -> list[tuple[str, str]]:
    header = "event_starttime,fl_goeschcls"
    time = "2024-01-01T01:30:00"
    contents = [
        "\n".join(
            [header, *(f"{time},{flare_class or ''}" for flare_class in _FLARE_CLASSES)]
        ),
        "\r\n".join([header, *(f'"{start}",B1' for start in _TIMESTAMP_STRINGS), ""]),
        f'\ufeff\n\r\n"fl_goeschcls","event_"starttime,fl_goeschcls\n'
        f'"M"1.5,{time},X9\n\n"a""b\r\n,c"d"e,{time}\n""\n \n',
        f'{header}\n{time},C"1\n{time},C2\r\r\n{time}\n{time},""\n{time},C3\r',
        f"event_starttime\n{time}\n",
        f"Event_Starttime,fl_goeschcls\n{time},M1\n",
        f"{header}\n{time},M1\n{time},M1,\n",
        f'{header}\n{time},M1\n{time},"M1""\n',
        f'"{header}\n{time},M1\n',
        f"{header},remarks\n{time},A1," + '"' + 'long, ""quoted""\n' * 5000 + '"\n',
        header,
        "\ufeff\r\n\n",
        "",
    ]
    nonstandard_names = [
        "flares_2024.csv.tmp",
        "FLARES_2024.csv",
        "flares_2024.CSV",
        "flares_.csv",
        "flares_2023.csv\n",
    ]
    return [
        *((f"flares_2024_{i}.csv", content) for i, content in enumerate(contents)),
        *((name, f"{header}\n{time},X1\n") for name in nonstandard_names),
        ("flares_2025.csv", ""),
        ("flares_2025.csv", header),
        ("flares_1999.csv", header),
    ]


def _events() -> list[tuple]:
    remarks = ['a, "b"', " outer ", "one\ntwo", "one\r\ntwo\r", '\\"', "\\", "#first"]
    remarks += ["\ufeff観測", "null", '""', "\t", "\0"]
    time = _TIMESTAMP_STRINGS[0]
    rows = [
        *(
            ("FL", "GOES", time, flare_class, "R1", None)
            for flare_class in _FLARE_CLASSES
        ),
        *(
            ("FL", "GOES", start, "B1", "r1", "")
            for start in [*_TIMESTAMP_STRINGS, None]
        ),
        *(("FL", "GOES", time, "A1", remark, remark) for remark in remarks),
        *(
            (event_type, observatory, time, "M1", "", None)
            for event_type in ("FL", "fl", None)
            for observatory in ("GOES", "GOES ", None)
        ),
    ]
    return [(SERIES, *row, at(10)) for row in rows]


def _feed() -> list[tuple]:
    readings = [
        (SERIES, at(-2), at(0), 5.0, 50),
        (SERIES, at(0), at(1), 900.0, 40),
        (SERIES, at(0.9), at(1), nan, 43),
        (SERIES, at(1), at(9), -inf, None),
        (SERIES, at(1), at(2), 3.0, 90),
        (SERIES, at(2), at(3), inf, 40),
        (SERIES, at(3), at(4), -999.9, 99),
        (SERIES, at(6), at(7), 90.0, 57),
        (SERIES, at(7), at(8), None, -5),
        (SERIES, at(9003), at(9004), 8.0, 120),
        (SERIES, None, at(1), 1.0, 10),
        (SERIES, utc(1970, 1, 1), at(1), 1.0, 10),
        (FEED_ONLY, utc(2025, 12, 31, 0, 59, 59), at(1), 2.0, 47),
        (FEED_ONLY, utc(2025, 12, 31, 1), at(1), 2.0, 47),
        (NEVER_MEASURED, utc(2021, 1, 1, 5), at(1), 6.0, 50),
    ]
    return [
        (series, observed_at, received_at, *[value] * 11, kp)
        for series, observed_at, received_at, value, kp in readings
    ]


def _forecasts() -> list[tuple]:
    boundary_probs = [0.3, 0.39, 0.395, 0.4, 0.6, 0.7, 0.0, 1.0, 0.35, 0.2, 0.29996]
    return [
        *(
            (SERIES, at(hour - 4), at(hour - 4), prob)
            for hour, prob in enumerate(boundary_probs)
        ),
        (SERIES, at(0.5), at(0), 0.1),
        (SERIES, at(1), at(2), 0.9),
        *((SERIES, at(50), at(60), prob) for prob in (nan, None, -0.1, 1.1, inf)),
        (SERIES, None, at(70), 0.5),
        (ONE_HOUR, utc(1969, 12, 31, 23, 30), at(0), 0.9),
        (ONE_HOUR, utc(1970, 1, 1), at(0), 0.395),
    ]


def _scores() -> list[tuple]:
    return [
        *(("edges", step % 2, step / 20) for step in range(21)),
        *(
            ("edges", *case)
            for case in [
                (1, -0.0),
                (0, 5e-324),
                (None, 0.5),
                (-1, 0.5),
                (2, 0.5),
                (1, nan),
            ]
        ),
        *(("nine in ten", 1, step / 10) for step in range(10)),
        ("nine in ten", 0, 0.05),
        *(("crowded", int(step % 3 == 0), 1 - step * 1e-15) for step in range(60)),
        ("", 1, 0.5),
    ]
