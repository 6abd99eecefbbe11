import random

import numpy as np
import pytest
from pyspark.sql.functions import count_if

from magnetide.operators import ordering
from magnetide.operators.ordering import (
    QuantileBuckets,
    find_split_points,
    with_time_index,
)
from magnetide.plans import datasets
from tests.support import at, make_df, collect_sorted_rows

KEY_SCHEMA = "datetime timestamp, series_id bigint"


@pytest.fixture(scope="module")
def keys():
    rng = random.Random(5)
    return sorted({(at(rng.randrange(40)), rng.randrange(-5, 5)) for _ in range(200)})


def test_time_index_orders_by_time_then_series(spark, keys):
    indexed_df = with_time_index(
        make_df(spark, KEY_SCHEMA, keys), tiebreak=["series_id"]
    )
    assert collect_sorted_rows(indexed_df) == [
        (*key, index, len(keys)) for index, key in enumerate(keys)
    ]


@pytest.mark.parametrize("few_rows", [1, 1000])
def test_split_points_match_requested_row_positions(spark, keys, few_rows, monkeypatch):
    monkeypatch.setattr(ordering, "FEW_ROWS", few_rows)
    df = make_df(spark, KEY_SCHEMA, keys)
    positions = [0, 1, 57, 58, len(keys) - 1, len(keys)]
    split_points = find_split_points(df, positions, tiebreak=["series_id"])
    assert (
        list(df.select(*(count_if(point.ahead) for point in split_points)).first())
        == positions
    )
    assert collect_sorted_rows(df.filter(split_points[2].ahead)) == keys[:57]


@pytest.mark.parametrize(("count", "train"), [(7, 5), (5, 4), (1, 0), (0, 0)])
def test_both_split_methods_round_train_size_down(spark, keys, count, train):
    df = make_df(spark, KEY_SCHEMA, keys[:count])
    expected = [
        (*key, "train" if index < train else "test")
        for index, key in enumerate(keys[:count])
    ]
    assert (
        collect_sorted_rows(datasets.chronological_split(df).drop("row_index"))
        == expected
    )
    assert collect_sorted_rows(datasets.Timeline(df).split()) == expected


@pytest.mark.parametrize(
    ("labels", "weights"),
    [([0] * 8 + [1] * 2, [(0, 1), (1, 4)]), ([1, 1], [(1, 1)]), ([], [])],
)
def test_class_weights_balance_the_classes(spark, labels, weights):
    weighted_df = datasets.with_class_weights(make_df(spark, "label int", zip(labels)))
    assert collect_sorted_rows(weighted_df.distinct()) == weights


def test_quantile_buckets_split_tightly_clustered_scores(spark):
    scores_df = spark.range(4000).selectExpr("1 - id * 1e-15 AS prob")
    bucket_counts_df = (
        QuantileBuckets(scores_df, "prob", 8)
        .assign(scores_df, "bucket")
        .groupBy("bucket")
        .count()
    )
    assert max(count for _, count in collect_sorted_rows(bucket_counts_df)) <= 1000


def test_drift_reports_exact_means_and_approximate_ks_distance(spark):
    rng = np.random.default_rng(6)
    splits = {
        "train": np.array(
            [rng.normal(0, 1, 9000), rng.integers(0, 3, 9000), np.ones(9000)]
        ),
        "test": np.array([rng.normal(0.5, 2, 37), rng.integers(1, 3, 37), np.ones(37)]),
    }
    rows = [(name, *row) for name, columns in splits.items() for row in columns.T]
    drift = collect_sorted_rows(
        datasets.compute_feature_drift(
            make_df(spark, "split string, a double, b double, c double", rows), "abc"
        )
    )
    for (_, train_mean, test_mean, ks_distance), train, test in zip(
        drift, *splits.values(), strict=True
    ):
        values = np.union1d(train, test)
        cdfs = [
            np.searchsorted(np.sort(sample), values, "right") / len(sample)
            for sample in (train, test)
        ]
        assert (train_mean, test_mean) == pytest.approx(
            (train.mean(), test.mean()), rel=1e-11
        )
        assert ks_distance == pytest.approx(np.abs(cdfs[0] - cdfs[1]).max(), abs=0.006)


def test_drift_is_null_for_empty_split(spark):
    test_only_df = make_df(spark, "split string, a double", [("test", 2.0)])
    assert collect_sorted_rows(datasets.compute_feature_drift(test_only_df, ["a"])) == [
        ("a", None, pytest.approx(2), None)
    ]
