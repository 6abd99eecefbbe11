"""Test held-out accuracy with default settings on a master table that spans many blocks."""

import pytest

from magnetide.models.explain import feature_importances
from magnetide.models.registry import load_model
from magnetide.plans import metrics, training
from magnetide.queries.inputs import Inputs


@pytest.fixture(scope="module")
def large(spark, data_root):
    store = Inputs(spark, str(data_root / "sf0.1")).store_with_master()
    assert training.load_timeline(store).size >= 100_000
    return store


def test_classifier_auc_loss_and_top_feature(large):
    assert metrics.roc_auc(training.train_and_evaluate(large)).first().auc >= 0.95
    model = load_model(large)
    assert model.losses[:, 1].min() < 0.5
    importances = feature_importances(model)
    assert max(importances, key=importances.get) in ("e_field", "bz_gse", "flow_speed")
