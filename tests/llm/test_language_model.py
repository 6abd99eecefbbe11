import math
import random
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from magnetide.llm.hmm import HiddenMarkovModel
from magnetide.llm.language_model import ModelSettings, score_documents
from tests.llm.corpora import EDGE_CASE_TEXTS, create_documents_df, tokenize
from tests.support import make_df, collect_sorted_rows


def test_forward_backward_matches_brute_force():
    model = HiddenMarkovModel.initial(np.array([5, 1, 3, 2]), states=3, seed=1)
    model = model._replace(transition=np.random.default_rng(1).dirichlet(np.ones(3), 3))
    sequences = [[0, 2], [3], [1, 1, 0, 3, 2], [2, 0], [3, 3, 1]]
    likelihoods = []
    counts = HiddenMarkovModel(*map(np.zeros_like, model))
    for symbols in sequences:
        path_probs = {
            path: model.start[path[0]]
            * math.prod(model.transition[step] for step in pairwise(path))
            * model.emission[symbols, path].prod()
            for path in product(range(3), repeat=len(symbols))
        }
        likelihoods.append(sum(path_probs.values()))
        for path, prob in path_probs.items():
            states = np.array(path)
            counts.start[path[0]] += prob / likelihoods[-1]
            np.add.at(
                counts.transition, (states[:-1], states[1:]), prob / likelihoods[-1]
            )
            np.add.at(counts.emission, (symbols, states), prob / likelihoods[-1])
    ragged = np.concatenate(sequences), np.array(list(map(len, sequences)))
    np.testing.assert_allclose(
        model.log10_likelihoods(*ragged), np.log10(likelihoods), rtol=1e-12
    )
    np.testing.assert_allclose(
        np.vstack(model.expected_counts(*ragged)), np.vstack(counts), rtol=1e-4
    )


def test_token_counts_are_exact_and_model_learns_word_order(spark):
    rng = random.Random(17)

    def generate_sentences(count: int) -> str:
        return " ".join(
            f"The n{rng.randrange(30)}oun v{int(900 ** rng.random())}erb"
            for _ in range(count)
        )

    texts = [generate_sentences(rng.randrange(5, 40)) for _ in range(300)]
    texts += [
        " ".join(rng.sample(texts[0].split(), len(texts[0].split()))),
        *EDGE_CASE_TEXTS,
        generate_sentences(20_000),
    ]
    settings = ModelSettings(
        states=6, passes=12, frequent_words=20, endings=64, block_tokens=1000
    )
    actual = collect_sorted_rows(
        score_documents(
            create_documents_df(spark, texts), col("doc_id") % 10 != 0, settings
        )
    )

    tokens = [[*tokenize(text), None] for text in texts]
    counts = Counter(
        token for n, doc_tokens in enumerate(tokens) if n % 10 for token in doc_tokens
    )
    total = counts.total()
    assert [row[:5] for row in actual] == [
        (
            n,
            n % 10 == 0,
            len(doc_tokens),
            sum(token in counts for token in doc_tokens),
            total,
        )
        for n, doc_tokens in enumerate(tokens)
    ]
    smoothed_total = total + 0.1 * (len(counts) + 1)
    unigram_scores = [
        sum(math.log10((counts[token] + 0.1) / smoothed_total) for token in doc_tokens)
        for doc_tokens in tokens
    ]
    assert [row[5] for row in actual] == pytest.approx(unigram_scores, rel=1e-10)
    gains = [
        (score - unigram_score) / n_tokens
        for _, _, n_tokens, _, _, unigram_score, score in actual
    ]
    assert min(gains[:300:10]) > 0.2 and gains[300] < 0 and gains[-1] > 0.2
    assert all(-math.inf < row[6] < 0 for row in actual)


def test_handles_duplicate_rows_nulls_and_empty_training_set(spark):
    docs = make_df(
        spark,
        "doc_id bigint, text string, training int",
        [(1, "a b", 0), (1, "a b", 0), (None, None, 0)],
    )
    settings = ModelSettings(passes=1)
    first_row, duplicate_row, null_id_row = collect_sorted_rows(
        score_documents(docs, col("doc_id") > 0, settings)
    )
    assert (
        first_row == duplicate_row
        and first_row[:5] == (1, False, 3, 3, 6)
        and null_id_row[:5] == (None, True, 1, 1, 6)
    )
    assert collect_sorted_rows(score_documents(docs, lit(False), settings))[0] == (
        1,
        True,
        3,
        0,
        0,
        0.0,
        0.0,
    )
    assert score_documents(docs.limit(0), lit(True), settings).collect() == []
