"""Compare the range operators, which avoid pairwise joins, with brute-force reference implementations.

Timestamps are sampled from a coarse grid so that ties and exact boundary matches are common.
"""

import random
from datetime import timedelta

import pytest

from magnetide.operators.aggregates import MergeableAggregate
from magnetide.operators.intervals import (
    match_nearest_interval_end,
    aggregate_preceding_events,
    compute_time_until_end,
)
from magnetide.operators.overtaking import with_overtaking_groups
from tests.support import at, make_df, collect_sorted_rows

HOUR = timedelta(hours=1)
INTERVALS_SCHEMA = "id int, key int, start timestamp, end timestamp"


def make_random_intervals(
    seed: int, count: int, spread: int, lengths: range
) -> list[tuple]:
    rng, intervals = random.Random(seed), []
    for interval_id in range(count):
        start = rng.randrange(2 * spread) / 2
        intervals.append(
            (
                interval_id,
                rng.randrange(4),
                at(start),
                at(start + rng.choice(lengths) / 2),
            )
        )
    return intervals + [
        (count + interval_id, *rest) for interval_id, *rest in intervals[: count // 5]
    ]


def run_time_until_end(spark, intervals, cap_hours):
    return compute_time_until_end(
        make_df(spark, INTERVALS_SCHEMA, intervals),
        "start",
        "end",
        below=cap_hours,
        name="left",
        keys=["key"],
    )


def test_time_until_end_is_minimum_over_active_intervals(spark):
    intervals = make_random_intervals(1, 120, 300, range(120))
    expected = []
    for key in range(4):
        for now in map(at, range(400)):
            remaining_hours = [
                (end - now) / HOUR
                for _, interval_key, start, end in intervals
                if interval_key == key and start <= now < end
            ]
            if remaining_hours and min(remaining_hours) < 30:
                expected.append((key, now, min(remaining_hours)))
    assert (
        collect_sorted_rows(
            run_time_until_end(
                spark, [*intervals, (-1, 0, at(0), None), (-2, 0, None, at(9))], 30
            )
        )
        == expected
    )


def test_time_until_end_starts_below_cap_for_long_interval(spark):
    result = collect_sorted_rows(
        run_time_until_end(
            spark, [(0, 0, at(0), at(1000.5)), (1, 1, at(0.2), at(0.8))], 999
        )
    )
    assert (len(result), result[0], result[-1]) == (
        999,
        (0, at(2), 998.5),
        (0, at(1000), 0.5),
    )


def test_nearest_end_counts_all_candidates_and_breaks_ties_by_id(spark):
    intervals = make_random_intervals(2, 200, 150, range(30))
    expected = []
    probes = [(key, at(hour)) for key in range(5) for hour in range(-10, 180, 3)]
    for key, now in probes:
        candidates = [
            (abs(end - now), id_, end)
            for id_, interval_key, start, end in intervals
            if interval_key == key and start < now
        ]
        candidates = [candidate for candidate in candidates if candidate[0] <= 5 * HOUR]
        expected.append(
            (
                key,
                now,
                len(candidates),
                *min(candidates, default=(None, None, None))[1:],
            )
        )
    probes_df = make_df(spark, "key int, datetime timestamp", probes)
    intervals_df = make_df(spark, INTERVALS_SCHEMA, intervals)
    assert (
        collect_sorted_rows(
            match_nearest_interval_end(
                probes_df,
                intervals_df,
                "start",
                "end",
                within_hours=5,
                carry=["id"],
                keys=["key"],
            )
        )
        == expected
    )


def test_preceding_events_window_bounds_are_inclusive(spark):
    rng = random.Random(3)
    events = [
        (
            rng.randrange(3),
            at(seconds=rng.randrange(300), microseconds=rng.choice([-1, 0, 1])),
            value,
        )
        for value in range(250)
    ]
    probes = sorted(
        (rng.randrange(4), at(seconds=rng.randrange(-10, 320))) for _ in range(400)
    )
    expected = []
    for key, now in probes:
        window_values = [
            value
            for event_key, time, value in events
            if event_key == key and now - timedelta(seconds=7) <= time <= now
        ]
        expected.append(
            (
                key,
                now,
                *(
                    (sum(window_values), min(window_values), max(window_values))
                    if window_values
                    else (None,) * 3
                ),
            )
        )
    result = aggregate_preceding_events(
        make_df(spark, "key int, datetime timestamp", probes),
        make_df(spark, "key int, datetime timestamp, x int", events),
        {
            function: MergeableAggregate(function, "x")
            for function in ("sum", "min", "max")
        },
        seconds=7,
        keys=["key"],
    )
    assert collect_sorted_rows(result) == expected


@pytest.mark.parametrize(
    ("spread", "lengths"), [(60, range(4)), (200, range(20)), (600, range(200))]
)
def test_overtaking_groups_match_connected_components(spark, spread, lengths):
    intervals = make_random_intervals(4, 500, spread, lengths)
    components = {interval: {interval} for interval in intervals}
    for slow in intervals:
        for fast in intervals:
            if (
                slow[1] == fast[1]
                and slow[2] < fast[2] <= slow[2] + 3 * HOUR
                and fast[3] < slow[3]
            ):
                merged = components[slow] | components[fast]
                components |= dict.fromkeys(merged, merged)
    expected = [
        (interval[0], min(group)[0], len(group), min(end for *_, end in group))
        for interval, group in components.items()
    ]
    assert len({size for _, _, size, _ in expected}) > 3

    intervals_df = make_df(spark, INTERVALS_SCHEMA, intervals)
    result = with_overtaking_groups(
        intervals_df, "start", "end", id_column="id", within_hours=3, keys=["key"]
    )
    assert (
        collect_sorted_rows(result, "id", "group_id", "group_size", "group_first_end")
        == expected
    )
