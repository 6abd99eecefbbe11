"""Fuzz the parsers against pure-Python reference implementations. All input text is synthetic."""

import math
import random
import re
from datetime import datetime, timedelta, timezone

from magnetide.domain import FIRST_TIME, LAST_TIME
from magnetide.sources import schemas
from magnetide.sources.flares import parse_flare_records
from magnetide.sources.lines import (
    WIND_LAYOUT,
    select_valid_rows,
    parse_cme_lines,
    parse_wind_lines,
)
from tests.support import (
    at,
    make_cme_line,
    make_df,
    collect_sorted_rows,
    make_wind_line,
)

NOISE_TOKENS = [
    *" \t\r\n\x0b\x0c\x00\x1f\x85\xa0\u2028#.-+eE/:0123456789٣",
    "",
    "",
    "NaN",
    "Halo",
    "e400",
]


def corrupt_texts(
    texts: list[str], noise_tokens: list[str], count: int, edit_limit: int
) -> list[str]:
    """Return copies of the texts with random substitutions, insertions, deletions and occasional truncation."""
    rng, corrupted = random.Random(12), []
    for _ in range(count):
        text = rng.choice(texts)
        for _ in range(rng.randrange(edit_limit)):
            pos = rng.randrange(len(text))
            text = (
                text[:pos] + rng.choice(noise_tokens) + text[pos + rng.randrange(2) :]
            )
        corrupted.append(text[: rng.choice([None] * 9 + [rng.randrange(20)])])
    return corrupted


def split_fields(text: str) -> list[bytes]:
    return text.encode().split()


def number(field: bytes, allowed_chars: bytes) -> float | None:
    try:
        value = math.nan if field.strip(allowed_chars) else float(field)
    except ValueError:
        return None
    return value if math.isfinite(value) else None


def try_parse_timestamp(*parts: bytes) -> datetime | None:
    try:
        return (
            datetime(*map(int, parts), tzinfo=timezone.utc)
            if all(map(bytes.isdigit, parts))
            else None
        )
    except (ValueError, OverflowError):
        return None


def read_wind(line: str) -> str | tuple:
    fields = split_fields(line.partition("#")[0])
    if len(fields) < 3:
        return "too_short"
    jan_first = try_parse_timestamp(fields[0], b"1", b"1", fields[2])
    days_in_year = (
        jan_first.replace(month=12, day=31).timetuple().tm_yday if jan_first else 0
    )
    if not (fields[1].isdigit() and 1 <= int(fields[1]) <= days_in_year):
        return "bad_time"
    *values, code = (
        (fields + [b""] * 55)[field.position] for field in WIND_LAYOUT.values()
    )
    kp_code = int(code) if code.isdigit() and len(code) <= 2 else None
    return (
        jan_first + timedelta(int(fields[1]) - 1),
        *(number(value, b"0123456789.+-eE") for value in values),
        kp_code,
    )


def read_cme(line: str) -> str | tuple:
    fields = split_fields(line)
    if len(fields) < 6:
        return "too_short"
    time_match = re.fullmatch(
        rb"(\d{4})/(\d\d?)/(\d\d?) (\d\d?):(\d\d?):(\d\d?)", b" ".join(fields[:2])
    )
    if not (time_match and try_parse_timestamp(*time_match.groups())):
        return "bad_time"
    speed = number(fields[4], b"0123456789.")
    return (
        "bad_speed"
        if speed is None
        else (
            try_parse_timestamp(*time_match.groups()),
            speed,
            int(b"Halo" in fields[2]),
        )
    )


def assert_parser_matches_reference(
    spark, lines: list[str], parser, reference_parser
) -> None:
    expected_valid, expected_rejected = [], []
    for line_id, line in enumerate(lines):
        result = reference_parser(line)
        if not split_fields(line.partition("#")[0]):
            continue
        if isinstance(result, tuple) and FIRST_TIME <= result[0] <= LAST_TIME:
            expected_valid.append((line_id, 1, *result))
        else:
            expected_rejected.append(
                (line_id, result if isinstance(result, str) else "out_of_range")
            )
    assert (
        len(expected_valid) > 500
        and len({reason for _, reason in expected_rejected}) >= 3
    )

    parsed_df = parser(
        make_df(
            spark,
            schemas.LINES,
            [(line_id, 1, line) for line_id, line in enumerate(lines)],
        )
    )
    assert collect_sorted_rows(select_valid_rows(parsed_df)) == expected_valid
    assert (
        collect_sorted_rows(
            parsed_df.filter("status = 'rejected'"), "line_id", "reason"
        )
        == expected_rejected
    )


def test_wind_parser_matches_reference(spark):
    originals = [
        make_wind_line(time, b_mag="-1e2", kp_code=7)
        for time in (at(0), at(23, days=365), LAST_TIME)
    ]
    assert_parser_matches_reference(
        spark,
        corrupt_texts(originals, NOISE_TOKENS, 6000, 30),
        parse_wind_lines,
        read_wind,
    )


def test_cme_parser_matches_reference(spark):
    originals = [
        make_cme_line(at(23.99, days=59), "450.5", "Halo"),
        make_cme_line(FIRST_TIME, 0),
        make_cme_line(LAST_TIME, 12),
    ]
    assert_parser_matches_reference(
        spark,
        corrupt_texts(originals, NOISE_TOKENS, 6000, 4),
        parse_cme_lines,
        read_cme,
    )


def parse_csv_reference(text: str) -> list[list[str]] | None:
    """Parse CSV character by character, skipping empty lines. Return None if a quote is unterminated."""
    records = []
    fields = [""]
    pos = 0
    line_start = 0
    field_start = 0
    while pos < len(text):
        if pos == field_start and text[pos] == '"':
            pos += 1
            while not (text.startswith('"', pos) and not text.startswith('""', pos)):
                if pos == len(text):
                    return None
                fields[-1] += text[pos]
                pos += 2 if text[pos] == '"' else 1
        elif text.startswith(("\n", "\r\n"), pos):
            records += [fields] if pos > line_start else []
            pos = text.index("\n", pos)
            fields = [""]
            line_start = pos + 1
            field_start = pos + 1
        elif text[pos] == ",":
            fields, field_start = [*fields, ""], pos + 1
        else:
            fields[-1] += text[pos]
        pos += 1
    return records + ([fields] if pos > line_start else [])


def test_flare_parser_matches_reference(spark):
    original = '\ufeffx,"fl_goeschcls",y\r\n1,M1,2\n"a\nb","C""2"\n\n,X3\n'
    texts = corrupt_texts(
        [original],
        ['"', '""', ",", "\n", "\r", " ", "", "\ufeff", "\u2028", "\\"],
        4000,
        5,
    )
    expected = []
    for file_id, text in enumerate(texts):
        records = parse_csv_reference(text.removeprefix("\ufeff"))
        if not records or max(map(len, records)) > len(records[0]):
            expected.append(
                (file_id, "empty" if records == [] else "malformed", False, None)
            )
            continue
        header, *rows = records
        classes = [
            dict(zip(header, row, strict=False)).get("fl_goeschcls") or None
            for row in rows
        ]
        expected += [(file_id, "read", True, value) for value in classes] or [
            (file_id, "read", False, None)
        ]

    files_df = make_df(
        spark,
        schemas.FILES,
        [(file_id, 1, "flares_2024.csv", text) for file_id, text in enumerate(texts)],
    )
    actual = collect_sorted_rows(
        parse_flare_records(files_df), "file_id", "status", "is_record", "flare_class"
    )
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
