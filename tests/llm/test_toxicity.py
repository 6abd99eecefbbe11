"""The toxic terms in this module are nonsense words used as synthetic test data."""

import random

import numpy as np
import pytest

from magnetide.llm.toxicity import (
    ToxicitySettings,
    drop_toxic,
    fit_toxicity,
    with_toxicity,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    apply_random_edits,
    prose,
)
from tests.support import make_df, collect_sorted_rows

LABELS_SCHEMA = "doc_id bigint, toxic int"


@pytest.fixture(scope="module")
def corpus(spark):
    """Return documents and labels. Every fifth text has a toxic word or a toxic bigram of individually benign words."""
    rng, texts = random.Random(18), []
    for n in range(1500):
        marker = (
            rng.choice(["Grobnik!", "grobniks", "sour herring"])
            if n % 5 == 0
            else "sour w1 herring"
        )
        texts.append(
            " ".join(f"{prose(rng, 25)} {marker}" for _ in range(rng.randrange(2, 6)))
        )
    return create_documents_df(spark, texts), make_df(
        spark, LABELS_SCHEMA, [(n, int(n % 5 == 0)) for n in range(1000)]
    )


@pytest.fixture(scope="module")
def model(corpus):
    return fit_toxicity(*corpus)


def test_classifies_held_out_texts(corpus, model):
    predictions = collect_sorted_rows(
        with_toxicity(corpus[0].filter("doc_id >= 1000"), model), "doc_id", "predicted"
    )
    assert np.mean([predicted == (n % 5 == 0) for n, predicted in predictions]) >= 0.99


@pytest.mark.parametrize("label", [0, 1])
def test_near_duplicates_in_one_class_do_not_bias_predictions(spark, corpus, label):
    rng, (docs, labels) = random.Random(20), corpus
    template = prose(rng, 150)
    near_duplicates = make_df(
        spark,
        "doc_id bigint, text string",
        [(n, apply_random_edits(rng, template, 1)) for n in range(2000, 2500)],
    )
    retrained_model = fit_toxicity(
        docs.union(near_duplicates),
        labels.union(near_duplicates.selectExpr("doc_id", str(label))),
    )
    predictions = collect_sorted_rows(
        with_toxicity(docs.filter("doc_id >= 1000"), retrained_model),
        "doc_id",
        "predicted",
    )
    assert np.mean([predicted == (n % 5 == 0) for n, predicted in predictions]) >= 0.99


def test_token_probabilities_sum_to_one_per_class_and_context(model):
    vocab_size = len(model.tokens) + 1
    for class_index in (0, 1):
        observed_mass = np.bincount(
            model.pairs // vocab_size, model.seen[:-1, class_index], vocab_size
        )
        np.testing.assert_allclose(
            observed_mass
            + model.backoff[:, class_index] * model.unigram[:, class_index].sum(),
            1,
            rtol=1e-5,
        )


def test_edge_case_texts_are_non_toxic_and_scores_are_length_invariant(spark, model):
    passage = (
        prose(random.Random(19), 200) + " grobnik grobnik grobnik grobnik grobnik "
    )
    texts = [*EDGE_CASE_TEXTS, "w7 " * 500, passage * 100, passage * 2000]
    scores = [
        score
        for _, score in collect_sorted_rows(
            with_toxicity(create_documents_df(spark, texts), model), "doc_id", "score"
        )
    ]
    assert all(0 <= score < 0.5 for score in scores[:-2]) and scores[0] == scores[1]
    assert 0.5 < scores[-1] == pytest.approx(scores[-2], abs=0.01)


def test_drop_toxic_preserves_duplicate_rows_and_colliding_columns(spark, model):
    rows = [
        (1, "w1 w2", 9),
        (1, "w1 w2", 9),
        (None, None, None),
        (2, "grobnik grobnik", 0),
    ]
    docs = make_df(spark, "doc_id bigint, text string, score int", rows)
    assert collect_sorted_rows(drop_toxic(docs, model)) == rows[:3]
    assert drop_toxic(docs.limit(0), model).collect() == []


def test_sample_bytes_limits_model_size(corpus):
    small_model = fit_toxicity(
        *corpus, ToxicitySettings(sample_bytes=2000, min_count=1)
    )
    assert 0 < len(small_model.pairs) <= 2000


@pytest.mark.parametrize(
    ("labels", "predicted"),
    [
        ([], 0),
        ([(0, 0), (1, None), (1, 7), (None, 1)], 0),
        ([(0, 1), (0, 0), (9, 1)], 1),
    ],
)
def test_predictions_depend_only_on_labels_when_a_class_is_missing(
    spark, labels, predicted
):
    docs = create_documents_df(spark, ["some words", "others", None])
    model = fit_toxicity(docs, make_df(spark, LABELS_SCHEMA, labels))
    assert (
        collect_sorted_rows(with_toxicity(docs, model), "predicted")
        == [(predicted,)] * 3
    )
