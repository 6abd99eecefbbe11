from contextlib import closing
from dataclasses import replace
from functools import reduce
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark import RDD
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql.functions import col, lit, nullif

from magnetide.models import boosting, explain, trees
from magnetide.models.boosting import ModelSpec, fit_boosted_trees
from magnetide.models.ensemble import BoostingSettings, EnsembleBuilder
from magnetide.models.registry import load_model, save_model
from magnetide.models.trees import Quantiles, Rows, to_bins
from tests.plain_boosting import fit_arrays

FEATURES = ("signal", "weak", "noise", "rare", "flat")
TRAIN_ROWS = 9000
SETTINGS = BoostingSettings(split_rows=1200)


@pytest.fixture(scope="module")
def planted() -> pd.DataFrame:
    """Synthetic data with a rare positive label that depends strongly on one feature and weakly on another."""
    rng, size = np.random.default_rng(10), 12_000
    signal, weak, noise = rng.normal(size=(3, size))
    label = rng.random(size) < 1 / (1 + np.exp(4 - 3 * signal - np.abs(weak)))
    columns = {
        "signal": signal,
        "weak": weak,
        "noise": noise,
        "rare": (rng.random(size) < 0.004) * 1,
        "flat": 1.0,
    }
    return pd.DataFrame(
        {"id": np.arange(size), **columns, "label": label.astype("int32")}
    )


@pytest.fixture(scope="module")
def table(spark, planted):
    return spark.createDataFrame(pa.Table.from_pandas(planted))


def make_model_spec(settings=SETTINGS, train_rows=TRAIN_ROWS, features=FEATURES):
    return ModelSpec(
        features, "label", col("id") < train_rows, col("id") >= train_rows, settings
    )


def fit(table, *specs):
    return fit_boosted_trees(table, specs, row_key=["id"])


def to_feature_matrix(planted):
    return planted[list(FEATURES)].to_numpy(float).T


@pytest.fixture(scope="module")
def model(table):
    return fit(table, make_model_spec())[0]


def test_learns_signal_feature_and_ranks_it_first(model, planted):
    probs = model.predict(to_feature_matrix(planted))[TRAIN_ROWS:]
    labels = planted.label.to_numpy()[TRAIN_ROWS:]
    assert (probs[labels == 1, None] > probs[labels == 0]).mean() > 0.92
    importances = explain.feature_importances(model)
    assert sorted(importances, key=importances.get, reverse=True)[:2] == [
        "signal",
        "weak",
    ]
    assert importances["flat"] == 0 and sum(importances.values()) == pytest.approx(100)


def test_best_round_losses_match_final_model_on_all_rows(model, planted):
    labels = planted.label.to_numpy()
    probs = model.predict(to_feature_matrix(planted))
    weights = (1 / np.bincount(labels[:TRAIN_ROWS]))[labels]
    losses = -np.log(np.where(labels, probs, 1 - probs))
    expected = [
        np.average(losses[idx], weights=weights[idx])
        for idx in np.split(planted.id.to_numpy(), [TRAIN_ROWS])
    ]
    assert model.losses[model.best_round - 1] == pytest.approx(expected, rel=1e-9)
    assert (
        model.best_round
        == model.losses[:, 1].argmin() + 1
        == len(model.losses) - SETTINGS.patience
    )


def test_multiple_rounds_per_pass_perform_as_well_as_sequential_boosting(
    model, planted
):
    sequential = fit_arrays(
        to_feature_matrix(planted),
        planted.label.to_numpy(),
        TRAIN_ROWS,
        FEATURES,
        SETTINGS,
    )
    assert model.losses[:, 1].min() < 1.01 * sequential.losses[:, 1].min()


def test_holdout_auc_is_comparable_to_mllib_with_same_tree_count(table):
    assembled_df = VectorAssembler(
        inputCols=list(FEATURES), outputCol="features"
    ).transform(table)
    mllib_gbt = GBTClassifier(
        maxIter=10,
        maxDepth=SETTINGS.depth,
        stepSize=SETTINGS.learning_rate,
        seed=SETTINGS.seed,
    )
    (model,) = fit(table, make_model_spec(replace(SETTINGS, max_rounds=10)))
    scored_df = model.score(
        mllib_gbt.fit(assembled_df.where(make_model_spec().train)).transform(
            assembled_df.where(make_model_spec().holdout)
        )
    )
    evaluator, mllib_evaluator = (
        BinaryClassificationEvaluator(rawPredictionCol=name)
        for name in ("prob", "rawPrediction")
    )
    assert evaluator.evaluate(scored_df) > mllib_evaluator.evaluate(scored_df) - 0.005


def test_single_block_matches_sequential_boosting(table, planted):
    settings = BoostingSettings(max_rounds=40)
    (model,) = fit(table, make_model_spec(settings, 900))
    sequential = fit_arrays(
        to_feature_matrix(planted), planted.label.to_numpy(), 900, FEATURES, settings
    )
    assert len(model.losses) == 40
    np.testing.assert_allclose(model.losses, sequential.losses, rtol=1e-9)


def test_split_search_on_all_rows_matches_sequential_boosting(
    table, planted, monkeypatch
):
    monkeypatch.setattr(boosting, "SUMMED_BLOCK_ROWS", 400)
    monkeypatch.setattr(boosting, "_RESULTS_PER_MERGE", 3)
    settings = BoostingSettings(max_rounds=4, depth=4, split_rows=0)
    (model,) = fit(table.where("id < 2400"), make_model_spec(settings, 1800))
    sequential = fit_arrays(
        to_feature_matrix(planted)[:, :2400],
        planted.label.to_numpy()[:2400],
        1800,
        FEATURES,
        settings,
    )
    np.testing.assert_array_equal(model.split_thresholds, sequential.split_thresholds)
    np.testing.assert_allclose(model.losses, sequential.losses, rtol=1e-9)


@pytest.mark.parametrize("split_rows", [0, 20_000, 100_000])
def test_finds_rare_signal_outside_first_block_of_large_table(spark, split_rows):
    settings = BoostingSettings(max_rounds=3, depth=1, split_rows=split_rows)
    # The block count is even, so rows with an odd random key (_lot) are never in the first block.
    rare_condition = "pmod(_lot, 2) = 1 AND id % 3000 = 0"
    df = boosting.with_random_key(spark.range(400_000), ["id"], settings.seed)
    df = df.selectExpr(
        "id",
        "hash(id) AS noise",
        f"int({rare_condition}) AS rare",
        f"int({rare_condition}) AS label",
    )
    (model,) = fit(df, make_model_spec(settings, 400_000, ["noise", "rare"]))
    assert explain.feature_importances(model)["rare"] > 90


def test_merged_quantiles_approximate_global_quantiles():
    partitions = [
        np.random.default_rng(n).normal(n / 10, 1, (1, 500 * n)) for n in range(40)
    ]
    edges = reduce(Quantiles.merge, map(Quantiles.of, partitions)).edges(16)[0, :15]
    np.testing.assert_allclose(
        (np.hstack(partitions).T <= edges).mean(axis=0),
        np.arange(1, 16) / 16,
        atol=0.005,
    )


def test_progress_is_logged_while_training(table, caplog):
    with caplog.at_level("INFO", "magnetide"):
        fit(
            table,
            make_model_spec(BoostingSettings(max_rounds=100, patience=100, depth=1)),
        )
    assert "Boosting round 100: train loss" in caplog.text


def test_rejects_non_binary_labels(table):
    with pytest.raises(ValueError, match="must be 0 or 1"):
        fit(table.withColumn("label", nullif("label", lit(1))), make_model_spec())


def test_model_is_unaffected_by_partitioning_joint_training_and_cache_loss(
    table, monkeypatch
):
    settings = replace(SETTINGS, max_rounds=20)
    (baseline,) = fit(table, make_model_spec(settings))
    # Disable caching so every pass recomputes its blocks, simulating the loss of all executors.
    monkeypatch.setattr(RDD, "persist", lambda rdd, level: rdd)
    monkeypatch.setattr(boosting, "PASSES_PER_CHECKPOINT", 3)
    other_specs = make_model_spec(replace(settings, seed=1), 500), make_model_spec(
        replace(settings, depth=2), features=["weak"]
    )
    *_, retrained = fit(
        table.repartition(3, "noise"), *other_specs, make_model_spec(settings)
    )
    np.testing.assert_array_equal(retrained.leaf_values, baseline.leaf_values)


def test_model_is_unaffected_by_multiple_blocks_per_task(table, monkeypatch):
    spec = make_model_spec(replace(SETTINGS, max_rounds=20))
    (baseline,) = fit(table, spec)
    monkeypatch.setattr(boosting, "MAX_TASKS", 3)
    np.testing.assert_allclose(fit(table, spec)[0].losses, baseline.losses, rtol=1e-9)


def test_probability_is_constant_with_fewer_than_two_classes(table):
    conditions = (col("label") == 0, col("label") == 1, lit(False))
    models = fit(
        table,
        *(replace(make_model_spec(), train=condition) for condition in conditions),
    )
    assert list(
        table.select(*(model.probability(table) for model in models)).first()
    ) == [0, 1, 0]
    assert all(
        model.best_round == 0 and not any(explain.feature_importances(model).values())
        for model in models
    )


def test_save_load_round_trip_preserves_scores(model, table, planted, store):
    save_model(replace(model, threshold=0.7), store)
    loaded = load_model(store)
    assert (loaded.settings, loaded.threshold) == (SETTINGS, 0.7)
    scored = (
        loaded.score(table.select(*reversed(table.columns))).orderBy("id").toArrow()
    )
    np.testing.assert_array_equal(
        scored["prob"], model.predict(to_feature_matrix(planted))
    )
    with pytest.raises(ValueError, match="lacks: weak"):
        loaded.score(table.drop("weak"))


def test_load_model_rejects_invalid_model_table(table, store):
    store.table("models/storm").replace(table.limit(1))
    with pytest.raises(ValueError, match="one complete model"):
        load_model(store)


def test_shapley_contributions_and_baseline_sum_to_log_odds(model, table):
    explained = table.select(
        model.probability(table), explain.shapley_contributions(model, table)
    ).toArrow()
    probs = np.array(explained[0])
    contributions = np.array(explained[1].to_pylist())
    np.testing.assert_allclose(
        contributions.sum(axis=1) + explain.baseline_log_odds(model),
        np.log(probs / (1 - probs)),
        atol=1e-8,
    )
    assert not contributions[:, FEATURES.index("flat")].any()


def test_shapley_table_averages_over_all_feature_permutations():
    rng = np.random.default_rng(11)
    features = np.array([4, 1, 4, 2])
    values = rng.normal(size=16)
    cover = rng.random(16)
    bits = (np.arange(16)[:, None] >> np.arange(3, -1, -1)) & 1

    def coalition_value(coalition):
        level_mask = np.isin(features, coalition)
        matching_leaves = (bits[:, None, level_mask] == bits[None, :, level_mask]).all(
            axis=2
        )
        return matching_leaves @ (values * cover) / (matching_leaves @ cover)

    for feature, contributions in explain.shapley_table(
        features, values, cover
    ).items():
        coalitions = [
            order[: order.index(feature)] for order in permutations([1, 2, 4])
        ]
        gains = [
            coalition_value([*coalition, feature]) - coalition_value(coalition)
            for coalition in coalitions
        ]
        np.testing.assert_allclose(contributions, np.mean(gains, axis=0), atol=1e-9)


def test_each_tree_level_selects_best_split(planted):
    columns = to_feature_matrix(planted)[:, :500]
    bins = to_bins(columns, Quantiles.of(columns).edges(16))
    labels = planted.label.to_numpy(np.uint8)[:500]
    rows = Rows(bins, labels, np.ones(500), np.array([1.0, 4.0]))

    def score(*splits):
        gradients, hessians = rows.leaf_sums(
            rows.leaves(np.transpose(splits)), len(splits)
        )
        return (gradients**2 / (hessians + 3)).sum()

    first, second = rows.best_shape(depth=2, bins=16, l2=3).T
    candidates = [
        (feature, threshold)
        for feature in range(len(FEATURES))
        for threshold in range(16)
    ]
    assert score(first) == pytest.approx(
        max(score(candidate) for candidate in candidates)
    )
    assert score(first, second) == pytest.approx(
        max(score(first, candidate) for candidate in candidates)
    )


def test_early_stopping_patience_counts_from_earliest_best_round():
    ensemble = EnsembleBuilder(FEATURES, replace(SETTINGS, patience=2), np.empty(0))
    for holdout_loss in (0.6, 0.5, 0.5, 0.7, 0.1):
        ensemble.add_losses(0.0, holdout_loss)
    assert (ensemble.finished, ensemble.best_round, len(ensemble.losses)) == (
        True,
        2,
        4,
    )


def test_pass_streams_blocks_without_loading_whole_partition(spark, monkeypatch):
    class InstanceCounter:
        alive = 0

        def __init__(self):
            self.restored = False

        def __setstate__(self, _):
            self.restored = True
            type(self).alive += 1

        def __del__(self):
            type(self).alive -= self.restored

    monkeypatch.setattr(
        boosting, "advance", lambda block, odds, work: (odds, block.alive)
    )
    monkeypatch.setattr(boosting, "add_reports", max)
    with closing(
        boosting._CachedBlocks(
            spark.sparkContext.range(40, numSlices=1).map(lambda _: InstanceCounter())
        )
    ) as cached:
        assert all(0 < cached.run_pass({}) <= 3 for _ in range(2))


@pytest.mark.parametrize("train_rows", [20, 700])
def test_short_series_matches_sequential_boosting_without_full_histograms(
    planted, monkeypatch, train_rows
):
    pdf = planted[:900]
    settings = BoostingSettings(max_rounds=30)
    sequential = fit_arrays(
        to_feature_matrix(pdf), pdf.label.to_numpy(), train_rows, FEATURES, settings
    )
    monkeypatch.delattr(trees, "_sums_up_to_each_bin")
    series = pa.Table.from_pandas(pdf.assign(_lot=pdf.id))
    model = boosting.fit_in_task(series, FEATURES, "label", train_rows, settings)
    np.testing.assert_array_equal(model.split_thresholds, sequential.split_thresholds)
    np.testing.assert_allclose(model.losses, sequential.losses, rtol=1e-9)


def test_loss_uses_few_log_evaluations_and_avoids_overflow(monkeypatch):
    rng = np.random.default_rng(12)
    weights = np.array([1.0, 4.0])
    call_sizes = []
    log1p = np.log1p
    labels = rng.integers(0, 2, 20_003, np.uint8)
    odds = np.exp(rng.normal(0, 4, 20_003))
    for scale in (1e200, 1):
        call_sizes.clear()
        monkeypatch.setattr(
            np, "log1p", lambda values: call_sizes.append(len(values)) or log1p(values)
        )
        loss = Rows(np.empty((0, len(odds))), labels, scale * odds, weights).loss()
        assert loss == pytest.approx(log1p(scale * odds) @ weights[labels], rel=1e-12)
    assert sum(call_sizes) < 100


def test_task_results_are_merged_in_order_before_collect(spark, monkeypatch):
    collected, collect = [], RDD.collect
    monkeypatch.setattr(
        RDD, "collect", lambda rdd: collected.extend(collect(rdd)) or collected
    )
    results_rdd = spark.sparkContext.parallelize([[number] for number in range(40)], 20)
    assert boosting._reduce_in_order(
        results_rdd, lambda left, right: left + right
    ) == list(range(40))
    assert len(collected) == 2


def test_shuffle_uses_one_byte_per_value(table, monkeypatch):
    shuffled = []
    repartition = type(table).repartitionById
    monkeypatch.setattr(
        type(table),
        "repartitionById",
        lambda df, *args: shuffled.append(df) or repartition(df, *args),
    )
    fit(table, make_model_spec(replace(SETTINGS, max_rounds=1)))
    (encoded_df,) = shuffled
    assert encoded_df.dtypes == [("_lot", "bigint"), ("codes", "binary")] and len(
        encoded_df.first().codes
    ) == 2 + len(FEATURES)
