import numpy as np
import pytest

from magnetide.operators import isotonic
from magnetide.plans import metrics
from tests.support import make_df, collect_sorted_rows

SCORES_SCHEMA = "run string, label int, prob double"


@pytest.fixture(scope="module")
def example(spark):
    return make_df(
        spark,
        "label int, prob double",
        [(0, 0.1), (0, 0.2), (1, 0.3), (0, 0.3), (0, 0.6), (1, 0.8)],
    )


@pytest.fixture(scope="module")
def runs() -> dict[str, tuple[np.ndarray, np.ndarray]]:
    """Labels and scores per run: continuous, tied, clustered near 0 and 1, reversed, constant, tiny or single-class."""
    rng = np.random.default_rng(7)
    risk = rng.random(6000)
    labels = (rng.random(6000) < risk**3).astype(int)
    cases = {
        "calm": (0 * labels[:50], risk[:50]),
        "constant": (labels[:300], np.full(300, 0.5)),
        "crowded": (labels, np.where(risk < 0.8, risk * 1e-12, 1 - (1 - risk) * 1e-12)),
        "reversed": (labels[:900], 1 - risk[:900]),
        "smooth": (labels, risk),
        "tied": (labels, risk.round(1)),
        "tiny": (np.array([0, 1, 0, 1, 1]), np.array([0.1, 0.1, 0.5, 0.4, 0.9])),
    }
    return dict(sorted(cases.items()))


@pytest.fixture(scope="module")
def scores(spark, runs):
    return make_df(
        spark,
        SCORES_SCHEMA,
        [
            (name, *row)
            for name, columns in runs.items()
            for row in zip(*columns, strict=True)
        ],
    )


def compute_pairwise_auc(labels, probs):
    if labels.min() == labels.max():
        return None
    return (np.sign(probs[labels == 1, None] - probs[labels == 0]).mean() + 1) / 2


def test_metrics_match_worked_example(example):
    assert collect_sorted_rows(metrics.confusion_matrix(example)) == [(2, 2, 0, 2)]
    assert collect_sorted_rows(metrics.roc_auc(example)) == [(2, 4, 0.8125)]
    assert [
        row[-1] for row in collect_sorted_rows(metrics.threshold_sweep(example))
    ] == [1, 1, 1, 0.5, 0.5]
    assert collect_sorted_rows(metrics.tune_threshold(example)) == [
        (0.3, 0.5, 1, 2, 2, 0, 2)
    ]
    curve = collect_sorted_rows(
        metrics.precision_recall_curve(example), "threshold", "precision", "recall"
    )
    assert curve == [
        (0.1, 1 / 3, 1),
        (0.2, 0.4, 1),
        (0.3, 0.5, 1),
        (0.6, 0.5, 0.5),
        (0.8, 1, 0.5),
    ]
    report = collect_sorted_rows(metrics.classification_report(example))
    assert report[:3] == [
        ("0", 1, 0.5, 2 / 3, 4),
        ("1", 0.5, 1, 2 / 3, 2),
        ("accuracy", None, None, 2 / 3, 6),
    ]


def test_auc_and_tuned_threshold_are_undefined_without_positives(example):
    negatives_df = example.filter("label = 0")
    assert collect_sorted_rows(metrics.roc_auc(negatives_df)) == [(0, 4, None)]
    assert collect_sorted_rows(metrics.tune_threshold(negatives_df)) == []
    assert (
        collect_sorted_rows(metrics.classify(negatives_df, None), "predicted")
        == [(None,)] * 4
    )


@pytest.mark.parametrize(
    ("area", "tolerance"), [(metrics.roc_auc, 1e-12), (metrics.approx_roc_auc, 0.003)]
)
def test_roc_auc_matches_pairwise_auc(scores, runs, area, tolerance):
    expected = [
        (
            name,
            labels.sum(),
            (1 - labels).sum(),
            pytest.approx(compute_pairwise_auc(labels, probs), abs=tolerance),
        )
        for name, (labels, probs) in runs.items()
    ]
    assert collect_sorted_rows(area(scores, ["run"])) == expected


def test_approx_threshold_gives_just_over_90_percent_recall(scores, runs):
    result = collect_sorted_rows(metrics.approx_recall_threshold(scores, ["run"]))
    assert [row[0] for row in result] == [name for name in runs if name != "calm"]
    for name, positives, threshold, recall, false_positives in result:
        labels, probs = runs[name]
        positive_probs = probs[labels == 1]
        assert positives == len(positive_probs) and threshold in positive_probs
        assert recall == (positive_probs >= threshold).mean() >= 0.9
        assert (positive_probs > threshold).sum() <= 0.905 * positives + 1
        assert false_positives == (probs[labels == 0] >= threshold).sum()


@pytest.mark.parametrize("fan_in", [2, 64])
def test_isotonic_calibration_matches_greatest_convex_minorant_slope(
    scores, runs, fan_in, monkeypatch
):
    monkeypatch.setattr(isotonic, "FAN_IN", fan_in)
    expected = []
    for name, (labels, probs) in runs.items():
        unique_probs, inverse, counts = np.unique(
            probs, return_inverse=True, return_counts=True
        )
        positive_counts, start = np.bincount(inverse, labels), 0
        while start < len(unique_probs):
            rates = positive_counts[start:].cumsum() / counts[start:].cumsum()
            end = len(unique_probs) - rates[::-1].argmin()
            expected += [
                (name, unique_probs[index], counts[index], rates.min())
                for index in range(start, end)
            ]
            start = end
    assert (
        collect_sorted_rows(metrics.isotonic_calibration(scores, ["run"])) == expected
    )
