import random
from collections import Counter

import numpy as np
import pytest

from magnetide.llm import cube, mixing
from magnetide.llm.mixing import mix_sources, plan_mix
from tests.llm.corpora import EDGE_CASE_TEXTS, tokenize
from tests.support import make_df, collect_sorted_rows

SCHEMA = "doc_id bigint, text string, source string"


def compute_reference_targets(
    sizes: dict, weights: dict, budget: float, max_repeats: int
) -> dict:
    targets, pending_sources, remaining_budget = (
        {},
        set(sizes),
        budget * sum(sizes.values()),
    )
    while pending_sources:
        allocations = {
            s: remaining_budget
            * weights[s]
            / sum(weights[other] for other in pending_sources)
            for s in pending_sources
        }
        capped = {
            s: max_repeats * sizes[s]
            for s in pending_sources
            if allocations[s] > max_repeats * sizes[s]
        }
        targets |= capped or allocations
        pending_sources, remaining_budget = pending_sources - set(
            capped or allocations
        ), remaining_budget - sum(capped.values())
    return targets


def test_flight_phase_preserves_totals_and_inclusion_probabilities():
    rng = np.random.default_rng(4)
    sizes = np.sort(rng.integers(0, 40, 30))[::-1]
    probabilities = rng.uniform(0.1, 0.9, 30)
    samples = np.array(
        [
            cube.run_flight_phase(
                sizes, probabilities, rng.integers(0, 2**63, 30).astype(np.uint64)
            )
            for _ in range(1500)
        ]
    )
    np.testing.assert_allclose(samples @ sizes, probabilities @ sizes)
    np.testing.assert_allclose(samples.sum(axis=1), probabilities.sum())
    assert ((samples > 0) & (samples < 1)).sum(axis=1).max() <= 2
    np.testing.assert_allclose(samples.mean(axis=0), probabilities, atol=0.05)


def test_plan_meets_source_targets_regardless_of_partitioning(spark, monkeypatch):
    monkeypatch.setattr(mixing, "FLIGHT_SIZE", 64)
    rng = random.Random(5)
    source_names = ["hot"] * 12 + [
        "Z",
        "b",
        "b",
        "b",
        "b",
        "b",
        "é",
        "～",
        "😀",
        None,
        None,
        None,
    ]
    rows = [
        (n, "w " * int(rng.lognormvariate(3, 1)), rng.choice(source_names))
        for n in range(4000)
    ]
    rows += [(4000 + n, text, "odd") for n, text in enumerate(EDGE_CASE_TEXTS)] + [
        (5000, None, "blank")
    ]
    docs = make_df(spark, SCHEMA, rows)
    plan = plan_mix(docs, (3, 1, 2), budget=1.5, max_repeats=2).drop("row_key")
    plan_rows = collect_sorted_rows(plan)
    assert [row[:3] for row in plan_rows] == [
        (n, source, len(tokenize(text))) for n, text, source in rows
    ]

    sorted_sources = [*sorted({source for _, _, source in rows if source}), None]
    sizes = {
        source: sum(row[2] for row in plan_rows if row[1] == source)
        for source in sorted_sources
    }
    targets = compute_reference_targets(
        sizes, dict(zip(sorted_sources, [3, 1, 2] * 9)), 1.5, 2
    )
    assert (
        0
        < sum(targets[source] == 2 * sizes[source] for source in sorted_sources)
        < len(sorted_sources)
    )
    for source in sorted_sources:
        _, _, size, source_size, target, copies = map(
            np.array, zip(*(row for row in plan_rows if row[1] == source))
        )
        rate = targets[source] / max(sizes[source], 1)
        assert set(source_size) == {sizes[source]} and target == pytest.approx(
            targets[source]
        )
        assert np.abs(copies - rate).max() < 1
        assert abs(size @ copies - targets[source]) <= size.max() / 2
        assert abs(copies.sum() - rate * len(copies)) < 2
    assert (
        collect_sorted_rows(
            plan_mix(docs.repartition(7), (3, 1, 2), budget=1.5, max_repeats=2).drop(
                "row_key"
            )
        )
        == plan_rows
    )
    assert (
        collect_sorted_rows(
            plan_mix(docs, (3, 1, 2), budget=1.5, max_repeats=2, seed=1).drop("row_key")
        )
        != plan_rows
    )


def test_mix_sources_resamples_rows_by_weight(spark):
    rows = (
        [(1, "a b", "x", 0)] * 600
        + [(None, "c d", "y", 0)] * 200
        + [(2, "e " * 100_000, "unnamed", None)]
    )
    docs = make_df(spark, f"{SCHEMA}, copies int", rows)
    mixed = mix_sources(docs, {"x": 1, "y": 1}, budget=1200 / 101_600, max_repeats=2)
    assert Counter(collect_sorted_rows(mixed)) == {rows[0]: 300, rows[600]: 300}
    assert mix_sources(docs.limit(0), [1]).collect() == []
    with pytest.raises(ValueError):
        plan_mix(docs, [1, -1])
